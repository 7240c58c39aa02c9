WITH f AS (
    SELECT f.*, g.product_id IS NOT NULL AS known
    FROM order_feed f LEFT JOIN (SELECT DISTINCT product_id FROM goods) g ON g.product_id = f.item_id
    
), a AS (
    SELECT report_date, count(*) AS rows,
           count(*) FILTER (WHERE customer_id IS NULL) AS null_customers,
           count(*) FILTER (WHERE event_at IS NULL) AS null_event,
           count(*) FILTER (WHERE NOT coalesce(quantity > 0, false)) AS bad_qty,
           count(*) FILTER (WHERE payment_amount < 0) AS neg_pay,
           count(*) FILTER (WHERE (status IS NOT NULL AND lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) NOT IN ('shipped', 'refunded'))) AS bad_status,
           count(*) FILTER (WHERE NOT known) AS unknown_item
    FROM f GROUP BY report_date
), checks AS (
    SELECT report_date, 'row_count' AS check_name, rows::DOUBLE AS observed, 1.0 AS expected, rows >= 1 AS passed, true AS blocking FROM a
    UNION ALL SELECT report_date, 'customer_null_share', null_customers / rows, 0.01, null_customers / rows <= 0.01, true FROM a
    UNION ALL SELECT report_date, 'event_at_not_null', null_event, 0.0, null_event = 0, false FROM a
    UNION ALL SELECT report_date, 'quantity_positive', bad_qty, 0.0, bad_qty = 0, false FROM a
    UNION ALL SELECT report_date, 'payment_not_negative', neg_pay, 0.0, neg_pay = 0, false FROM a
    UNION ALL SELECT report_date, 'status_domain', bad_status, 0.0, bad_status = 0, false FROM a
    UNION ALL SELECT report_date, 'item_known', unknown_item, 0.0, unknown_item = 0, false FROM a
)
SELECT report_date, check_name, observed, expected, passed, blocking,
       NOT bool_or(blocking AND NOT passed) OVER (PARTITION BY report_date) AS published
FROM checks
