WITH d AS (SELECT coalesce(sum(n), 0) AS o FROM (SELECT count(*) AS n FROM shop_orders GROUP BY order_id HAVING count(*) > 1))
SELECT 'orders_order_id_unique' AS check_name, CAST(o AS DOUBLE) AS observed, CAST(0 AS DOUBLE) AS expected, o = 0 AS passed, true AS blocking FROM d
