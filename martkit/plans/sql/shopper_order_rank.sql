SELECT order_id, shopper_id,
       row_number() OVER (PARTITION BY shopper_id ORDER BY order_ts, order_id) AS order_seq,
       rank() OVER (PARTITION BY shopper_id ORDER BY cost DESC) AS cost_rank,
       dense_rank() OVER (PARTITION BY shopper_id ORDER BY cost DESC) AS cost_dense_rank,
       count(*) OVER (PARTITION BY shopper_id) AS orders
FROM shop_orders WHERE shopper_id IS NOT NULL
