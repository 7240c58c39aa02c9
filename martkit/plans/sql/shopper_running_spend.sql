SELECT order_id, shopper_id,
       CAST(sum(cost) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS running_spend,
       avg(cost::DOUBLE) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg_3,
       CAST(sum(cost) OVER (PARTITION BY shopper_id) AS DECIMAL(28,2)) AS shopper_total
FROM shop_orders WHERE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'closed' AND shopper_id IS NOT NULL
WINDOW w AS (PARTITION BY shopper_id ORDER BY order_ts, order_id)
