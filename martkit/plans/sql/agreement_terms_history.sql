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
), marked AS (
    SELECT *, ROW(agreement_number, agreement_rate, agreement_commission) AS terms FROM parsed
), changes AS (
    SELECT *, (lag(terms) OVER w IS DISTINCT FROM terms)::INT AS changed FROM marked
    WINDOW w AS (PARTITION BY agreement_id ORDER BY start, shipping_id, vendor_id, agreement_number, agreement_rate, agreement_commission)
), runs AS (
    SELECT *, sum(changed) OVER (PARTITION BY agreement_id ORDER BY start, shipping_id, vendor_id, agreement_number, agreement_rate, agreement_commission ROWS UNBOUNDED PRECEDING)::BIGINT AS version
    FROM changes
), periods AS (
    SELECT agreement_id, version, agreement_number, agreement_rate, agreement_commission, min(start) AS valid_from, count(*) AS shipments
    FROM runs GROUP BY ALL
)
SELECT agreement_id, version, agreement_number, agreement_rate, agreement_commission, valid_from,
       lead(valid_from) OVER (PARTITION BY agreement_id ORDER BY version) AS valid_to, shipments
FROM periods
