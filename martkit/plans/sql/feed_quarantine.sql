WITH f AS (
    SELECT f.*, g.product_id IS NOT NULL AS known
    FROM order_feed f LEFT JOIN (SELECT DISTINCT product_id FROM goods) g ON g.product_id = f.item_id
), l AS (
    SELECT uniq_id, report_date, customer_id, item_id, quantity,
           list_filter([CASE WHEN customer_id IS NULL THEN 'customer_not_null' END,
                        CASE WHEN event_at IS NULL THEN 'event_at_not_null' END,
                        CASE WHEN NOT coalesce(quantity > 0, false) THEN 'quantity_positive' END,
                        CASE WHEN (status IS NOT NULL AND lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) NOT IN ('shipped', 'refunded')) THEN 'status_domain' END,
                        CASE WHEN NOT known THEN 'item_known' END], lambda x: x IS NOT NULL) AS failed_checks
    FROM f
)
SELECT *, len(failed_checks) = 0 AS is_good FROM l
