SELECT order_id, shopper_id,
       lag(order_id) OVER w AS prev_order_id, lead(order_id) OVER w AS next_order_id,
       date_diff('day', (lag(order_ts) OVER w)::DATE, order_ts::DATE)::BIGINT AS days_since_prev,
       min(order_ts) OVER (PARTITION BY shopper_id) AS first_order_ts
FROM shop_orders WHERE shopper_id IS NOT NULL
WINDOW w AS (PARTITION BY shopper_id ORDER BY order_ts, order_id)
