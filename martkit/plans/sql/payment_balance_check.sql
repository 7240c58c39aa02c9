WITH d AS (SELECT count(*) FILTER (WHERE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'closed' AND (payment IS NULL OR payment + bonus_payment <> cost)) = 0 AS ok FROM shop_orders)
SELECT 'closed_orders_balanced' AS check_name, CAST(CASE WHEN ok THEN 1 ELSE 0 END AS DOUBLE) AS observed, CAST(1 AS DOUBLE) AS expected, coalesce(ok, false) AS passed, false AS blocking FROM d
