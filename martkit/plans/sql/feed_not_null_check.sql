WITH d AS (SELECT count(*) FILTER (WHERE customer_id IS NULL OR event_at IS NULL OR payment_amount IS NULL) AS o FROM order_feed)
SELECT 'feed_required_not_null' AS check_name, CAST(o AS DOUBLE) AS observed, CAST(0 AS DOUBLE) AS expected, o = 0 AS passed, true AS blocking FROM d
