WITH latest AS (
    SELECT shipping_id, min(state_at) AS start, max(ROW(state_at, row_id)) AS last FROM shipping_wide GROUP BY shipping_id
), shipments AS (
    SELECT l.shipping_id, w.vendor_id, w.agreement_info, l.start
    FROM latest l JOIN shipping_wide w ON w.shipping_id = l.shipping_id AND ROW(w.state_at, w.row_id) = l.last
    UNION ALL SELECT shipping_id, vendor_id, agreement_info, booked_at FROM shipping_archive
), parsed AS (
    SELECT shipping_id, vendor_id, start, split_part(agreement_info, ':', 1)::BIGINT AS agreement_id,
           split_part(agreement_info, ':', 2) AS agreement_number, split_part(agreement_info, ':', 3)::DOUBLE AS agreement_rate,
           split_part(agreement_info, ':', 4)::DOUBLE AS agreement_commission
    FROM shipments WHERE regexp_full_match(agreement_info, '([0-9]+):([^:]+):([0-9]+(\.[0-9]+)?):([0-9]+(\.[0-9]+)?)')
)
SELECT vendor_id, agreement_id, count(*) AS shipments,
       count(DISTINCT agreement_rate) AS rates, min(agreement_rate) AS min_rate, max(agreement_rate) AS max_rate,
       count(DISTINCT agreement_commission) AS commissions, min(agreement_commission) AS min_commission, max(agreement_commission) AS max_commission
FROM parsed GROUP BY vendor_id, agreement_id HAVING rates > 1 OR commissions > 1
