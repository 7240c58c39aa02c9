WITH d AS (SELECT count(*) AS o FROM shop_orders o WHERE shopper_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shoppers s WHERE s.shopper_id = o.shopper_id))
SELECT 'orders_shopper_known' AS check_name, CAST(o AS DOUBLE) AS observed, CAST(0 AS DOUBLE) AS expected, o = 0 AS passed, true AS blocking FROM d
