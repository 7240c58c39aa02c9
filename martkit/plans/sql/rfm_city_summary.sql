WITH latest AS (
    SELECT order_id, status FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, log_id DESC) AS rn FROM order_status_log
    ) WHERE rn = 1
), current_orders AS (
    SELECT o.order_id, o.shopper_id, o.order_ts, o.cost,
           coalesce(l.status, upper(substr(regexp_replace(o.status, '^\s+|\s+$', '', 'g'), 1, 1)) || lower(substr(regexp_replace(o.status, '^\s+|\s+$', '', 'g'), 2))) AS status
    FROM shop_orders o LEFT JOIN latest l USING (order_id)
), counted AS (
    SELECT shopper_id, max(order_ts) AS last_ts, count(*) AS n, sum(cost) AS spend FROM current_orders
    WHERE status = 'Closed' AND order_ts < TIMESTAMP '2025-03-01 00:00:00' AND shopper_id IS NOT NULL
    GROUP BY shopper_id
), metrics AS (
    SELECT s.shopper_id, date_diff('day', c.last_ts::DATE, DATE '2025-03-01')::BIGINT AS recency_days,
           coalesce(c.n, 0)::BIGINT AS frequency, CAST(coalesce(c.spend, 0) AS DECIMAL(18,2)) AS monetary
    FROM shoppers s LEFT JOIN counted c USING (shopper_id)
), scored AS (
    SELECT *, ntile(5) OVER (ORDER BY recency_days DESC NULLS FIRST, shopper_id) AS r_score,
              ntile(5) OVER (ORDER BY frequency, shopper_id) AS f_score,
              ntile(5) OVER (ORDER BY monetary, shopper_id) AS m_score
    FROM metrics
)
, located AS (
    SELECT sc.*, ci.city_id, ci.city_name, ci.region_name
    FROM scored sc JOIN shoppers s USING (shopper_id) LEFT JOIN cities ci ON ci.city_id = s.city_id
)
SELECT city_id, city_name, region_name, count(*) AS shoppers,
       count(*) FILTER (WHERE r_score = 5 AND f_score = 5 AND m_score = 5) AS champions,
       count(*) FILTER (WHERE r_score = 1) AS dormant,
       count(*) FILTER (WHERE r_score = 5 AND f_score = 5 AND m_score = 5) / count(*) AS champion_share
FROM located GROUP BY city_id, city_name, region_name
