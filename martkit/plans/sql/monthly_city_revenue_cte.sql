WITH closed AS (
    SELECT o.cost, date_trunc('month', o.order_ts)::DATE AS month, ci.city_id, ci.city_name
    FROM shop_orders o
    LEFT JOIN shoppers s ON s.shopper_id = o.shopper_id
    LEFT JOIN cities ci ON ci.city_id = s.city_id
    WHERE lower(regexp_replace(o.status, '^\s+|\s+$', '', 'g')) = 'closed'
), per_city AS (
    SELECT month, city_id, any_value(city_name) AS city_name, count(*) AS orders, sum(cost) AS revenue
    FROM closed GROUP BY month, city_id
)
SELECT month, city_id, city_name, orders, CAST(revenue AS DECIMAL(28,2)) AS revenue,
       revenue::DOUBLE / orders AS avg_cost,
       CASE WHEN sum(revenue) OVER (PARTITION BY month) <> 0
            THEN revenue::DOUBLE / (sum(revenue) OVER (PARTITION BY month))::DOUBLE END AS month_share
FROM per_city
