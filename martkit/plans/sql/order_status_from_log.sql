WITH latest AS (
    SELECT order_id, status FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, log_id DESC) AS rn FROM order_status_log
    ) WHERE rn = 1
)
SELECT o.order_id, o.shopper_id, o.order_ts,
       CASE WHEN l.status IS NOT NULL THEN l.status
            ELSE upper(substr(regexp_replace(o.status, '^\s+|\s+$', '', 'g'), 1, 1)) || lower(substr(regexp_replace(o.status, '^\s+|\s+$', '', 'g'), 2)) END AS status,
       o.cost, o.payment, o.bonus_payment,
       CASE WHEN l.status IS NOT NULL THEN 'log' ELSE 'table' END AS status_source
FROM shop_orders o LEFT JOIN latest l ON l.order_id = o.order_id
