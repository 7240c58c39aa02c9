WITH once AS (
    SELECT order_id, status, changed_at, min(log_id) AS log_id FROM order_status_log GROUP BY ALL
), pairs AS (
    SELECT order_id, lag(status) OVER (PARTITION BY order_id ORDER BY changed_at, log_id) AS from_status, status AS to_status FROM once
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS orders,
       coalesce((from_status IS NULL AND to_status = 'Open') OR (from_status = 'Open' AND to_status = 'Paid')
             OR (from_status = 'Paid' AND to_status = 'Shipping') OR (from_status = 'Shipping' AND to_status = 'Closed')
             OR (from_status IN ('Open', 'Paid', 'Shipping') AND to_status = 'Cancelled'), false) AS allowed
FROM pairs GROUP BY from_status, to_status
