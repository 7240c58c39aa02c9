WITH f AS (
    SELECT order_id,
           min(changed_at) FILTER (WHERE status = 'Open') AS opened_at,
           min(changed_at) FILTER (WHERE status = 'Paid') AS paid,
           min(changed_at) FILTER (WHERE status = 'Shipping') AS shipping,
           min(changed_at) FILTER (WHERE status = 'Closed') AS closed,
           count(*) FILTER (WHERE status = 'Cancelled') > 0 AS cancelled
    FROM order_status_log GROUP BY order_id
)
SELECT order_id, opened_at,
       (epoch_us(paid) - epoch_us(opened_at)) / 3.6e9 AS hours_to_paid,
       (epoch_us(shipping) - epoch_us(opened_at)) / 3.6e9 AS hours_to_shipping,
       (epoch_us(closed) - epoch_us(opened_at)) / 3.6e9 AS hours_to_closed,
       cancelled
FROM f WHERE opened_at IS NOT NULL
