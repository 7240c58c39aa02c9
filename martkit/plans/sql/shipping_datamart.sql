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
se AS (
    SELECT shipping_id, min(state_at) FILTER (WHERE state = 'booked') AS started_at,
           max(state_at) FILTER (WHERE state = 'delivered') AS finished_at
    FROM shipping_wide GROUP BY shipping_id
),
latest AS (SELECT l.*, se.started_at, se.finished_at FROM l JOIN se USING (shipping_id)),
mart AS (
    SELECT shipping_id, vendor_id, transfer_type,
           floor((epoch_us(finished_at) - epoch_us(started_at)) / 86400000000)::BIGINT AS full_days,
           coalesce(finished_at > plan_at, false) AS is_delay,
           coalesce(status = 'finished', false) AS is_finished,
           CASE WHEN coalesce(finished_at > plan_at, false) THEN floor((epoch_us(finished_at) - epoch_us(plan_at)) / 86400000000)::BIGINT ELSE 0 END AS delay_days,
           payment_amount,
           payment_amount::DOUBLE * (country_base_rate + agreement_rate
               + CASE WHEN transfer_type IS NOT NULL AND transfer_model IS NOT NULL THEN transfer_rate END) AS vat,
           payment_amount::DOUBLE * agreement_commission AS profit,
           ship_country, started_at
    FROM latest
)
SELECT shipping_id, vendor_id, transfer_type, full_days, is_delay, is_finished, delay_days, payment_amount, vat, profit FROM mart
