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
)
SELECT check_name, CAST(observed AS DOUBLE) AS observed, 0.0 AS expected, observed = 0 AS passed, blocking FROM checks
