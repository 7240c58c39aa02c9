SELECT order_id, shopper_id, order_ts, 'Closed' AS status, cost, payment, bonus_payment
FROM shop_orders
WHERE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'closed'
  AND date_trunc('month', order_ts) = (SELECT date_trunc('month', max(order_ts)) FROM shop_orders)
