WITH p AS (SELECT *,
       CASE WHEN regexp_full_match(agreement_info, '([0-9]+):([^:]+):([0-9]+(\.[0-9]+)?):([0-9]+(\.[0-9]+)?)') THEN split_part(agreement_info, ':', 1)::BIGINT END AS agreement_id,
       CASE WHEN regexp_full_match(agreement_info, '([0-9]+):([^:]+):([0-9]+(\.[0-9]+)?):([0-9]+(\.[0-9]+)?)') THEN split_part(agreement_info, ':', 2) END AS agreement_number,
       CASE WHEN regexp_full_match(agreement_info, '([0-9]+):([^:]+):([0-9]+(\.[0-9]+)?):([0-9]+(\.[0-9]+)?)') THEN split_part(agreement_info, ':', 3)::DOUBLE END AS agreement_rate,
       CASE WHEN regexp_full_match(agreement_info, '([0-9]+):([^:]+):([0-9]+(\.[0-9]+)?):([0-9]+(\.[0-9]+)?)') THEN split_part(agreement_info, ':', 4)::DOUBLE END AS agreement_commission,
       CASE WHEN length(transfer_info) - length(replace(transfer_info, ':', '')) = 1 THEN lower(trim(split_part(transfer_info, ':', 1))) END AS transfer_type,
       CASE WHEN length(transfer_info) - length(replace(transfer_info, ':', '')) = 1 THEN lower(trim(split_part(transfer_info, ':', 2))) END AS transfer_model
FROM shipping_wide),
l AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY shipping_id ORDER BY state_at DESC, row_id DESC) AS rn FROM p) WHERE rn = 1
),
agr AS (
    SELECT DISTINCT agreement_id, agreement_number, agreement_rate, agreement_commission FROM p WHERE agreement_id IS NOT NULL
),
before AS (
    SELECT DISTINCT shipping_id, vendor_id, payment_amount, plan_at,
           coalesce(CASE WHEN transfer_type IS NOT NULL AND transfer_model IS NOT NULL THEN transfer_type || ':' || transfer_model END,
                    transfer_info) AS transfer_info,
           transfer_rate, ship_country, country_base_rate, agreement_info
    FROM p
),
after AS (
    SELECT l.shipping_id, l.vendor_id, l.payment_amount, l.plan_at,
           CASE WHEN l.transfer_type IS NOT NULL AND l.transfer_model IS NOT NULL THEN l.transfer_type || ':' || l.transfer_model END AS transfer_info,
           CASE WHEN l.transfer_type IS NOT NULL AND l.transfer_model IS NOT NULL THEN l.transfer_rate END AS transfer_rate,
           l.ship_country, l.country_base_rate,
           CASE WHEN a.agreement_id IS NOT NULL
                THEN printf('%d:%s:%.2f:%.3f', a.agreement_id, a.agreement_number, a.agreement_rate, a.agreement_commission) END AS agreement_info
    FROM l LEFT JOIN agr a ON a.agreement_id = l.agreement_id
)
SELECT 'missing' AS side, * FROM (SELECT * FROM before EXCEPT SELECT * FROM after)
UNION ALL
SELECT 'extra' AS side, * FROM (SELECT * FROM after EXCEPT SELECT * FROM before)
