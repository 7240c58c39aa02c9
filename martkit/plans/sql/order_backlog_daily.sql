WITH days AS (
    SELECT unnest(generate_series(min(changed_at)::DATE, max(changed_at)::DATE, INTERVAL 1 DAY))::DATE AS day FROM order_status_log
), changes AS (
    SELECT order_id, changed_at::DATE AS day, changed_at,
           lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status,
           row_number() OVER (PARTITION BY order_id, changed_at::DATE ORDER BY changed_at DESC, log_id DESC) AS rn
    FROM order_status_log
), held AS (
    SELECT *, lead(day) OVER (PARTITION BY order_id ORDER BY day) AS next_day FROM changes WHERE rn = 1
)
SELECT d.day, upper(h.status[1]) || h.status[2:] AS status, count(*) AS orders,
       coalesce(sum(o.cost), 0)::DECIMAL(18,2) AS cost, min(h.changed_at) AS oldest_since
FROM days d JOIN held h ON h.day <= d.day AND (h.next_day IS NULL OR d.day < h.next_day)
LEFT JOIN shop_orders o USING (order_id)
WHERE h.status IN ('open', 'paid', 'shipping')
GROUP BY ALL
