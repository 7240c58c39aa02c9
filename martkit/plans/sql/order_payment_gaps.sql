SELECT * FROM (
    SELECT order_id, shopper_id, cost, payment, bonus_payment,
           CAST(cost - payment - bonus_payment AS DECIMAL(20,2)) AS gap,
           CASE WHEN cost < 0 THEN 'negative_cost' WHEN payment IS NULL THEN 'missing_payment'
                WHEN payment + bonus_payment <> cost THEN 'unbalanced' END AS reason
    FROM shop_orders
) WHERE reason IS NOT NULL
