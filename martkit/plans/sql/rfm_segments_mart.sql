WITH o AS (SELECT * FROM shop_orders),
c AS (
    SELECT count(*) FILTER (WHERE order_id IS NULL) AS id_null,
           count(*) FILTER (WHERE order_ts IS NULL) AS ts_null,
           count(*) FILTER (WHERE shopper_id IS NULL) AS shopper_null,
           count(*) FILTER (WHERE status IS NOT NULL AND lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) NOT IN ('open', 'paid', 'shipping', 'closed', 'cancelled')) AS bad_status,
           count(*) FILTER (WHERE cost < 0) AS neg_cost,
           count(*) FILTER (WHERE payment IS NOT NULL AND payment + bonus_payment <> cost) AS unbalanced
    FROM o
),
u AS (SELECT coalesce(sum(n), 0) AS dup FROM (SELECT count(*) AS n FROM o GROUP BY order_id HAVING count(*) > 1)),
k AS (SELECT count(*) AS unknown FROM o WHERE shopper_id IS NOT NULL AND shopper_id NOT IN (SELECT shopper_id FROM shoppers WHERE shopper_id IS NOT NULL)),
l AS (SELECT count(*) AS orphan FROM order_status_log g WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM o WHERE order_id IS NOT NULL)),
checks AS (
    SELECT 'orders_id_not_null' AS check_name, id_null AS observed, true AS blocking FROM c
    UNION ALL SELECT 'orders_id_unique', dup, true FROM u
    UNION ALL SELECT 'orders_ts_not_null', ts_null, true FROM c
    UNION ALL SELECT 'orders_shopper_not_null', shopper_null, true FROM c
    UNION ALL SELECT 'orders_shopper_known', unknown, true FROM k
    UNION ALL SELECT 'orders_status_domain', bad_status, false FROM c
    UNION ALL SELECT 'orders_cost_nonnegative', neg_cost, false FROM c
    UNION ALL SELECT 'orders_payment_balanced', unbalanced, false FROM c
    UNION ALL SELECT 'log_order_known', orphan, false FROM l
),
latest AS (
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
SELECT shopper_id, r_score AS recency, f_score AS frequency, m_score AS monetary_value,
       r_score::VARCHAR || f_score::VARCHAR || m_score::VARCHAR AS segment
FROM scored
WHERE NOT EXISTS (SELECT 1 FROM checks WHERE blocking AND observed <> 0
                  AND check_name NOT IN ('orders_shopper_not_null', 'orders_shopper_known'))
