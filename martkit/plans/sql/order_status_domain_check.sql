WITH d AS (SELECT count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('Open', 'Paid', 'Shipping', 'Closed', 'Cancelled')) AS o FROM shop_orders)
SELECT 'orders_status_domain' AS check_name, CAST(o AS DOUBLE) AS observed, CAST(0 AS DOUBLE) AS expected, o = 0 AS passed, false AS blocking FROM d
