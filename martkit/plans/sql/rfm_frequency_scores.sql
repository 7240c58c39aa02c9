WITH counted AS (
    SELECT shopper_id, max(order_ts) AS last_ts, count(*) AS n, sum(cost) AS spend
    FROM shop_orders
    WHERE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'closed' AND order_ts < TIMESTAMP '2025-03-01 00:00:00' AND shopper_id IS NOT NULL
    GROUP BY shopper_id
), metrics AS (
    SELECT s.shopper_id, date_diff('day', c.last_ts::DATE, DATE '2025-03-01')::BIGINT AS recency_days,
           coalesce(c.n, 0)::BIGINT AS frequency, CAST(coalesce(c.spend, 0) AS DECIMAL(18,2)) AS monetary
    FROM shoppers s LEFT JOIN counted c USING (shopper_id)
)
SELECT shopper_id, frequency, ntile(5) OVER (ORDER BY frequency, shopper_id) AS f_score FROM metrics
