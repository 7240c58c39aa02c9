SELECT order_id, shopper_id, order_ts, status, cost, payment, bonus_payment FROM shop_orders
