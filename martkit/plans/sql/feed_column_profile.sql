SELECT column_name, rows, nulls, distinct_values, min_value, max_value FROM (
SELECT 0 AS i, 'uniq_id' AS column_name, count(*) AS rows, count(*) - count(uniq_id) AS nulls,
       count(DISTINCT uniq_id) AS distinct_values, CAST(min(uniq_id) AS VARCHAR) AS min_value, CAST(max(uniq_id) AS VARCHAR) AS max_value
FROM order_feed
UNION ALL
SELECT 1 AS i, 'report_date' AS column_name, count(*) AS rows, count(*) - count(report_date) AS nulls,
       count(DISTINCT report_date) AS distinct_values, CAST(min(report_date) AS VARCHAR) AS min_value, CAST(max(report_date) AS VARCHAR) AS max_value
FROM order_feed
UNION ALL
SELECT 2 AS i, 'event_at' AS column_name, count(*) AS rows, count(*) - count(event_at) AS nulls,
       count(DISTINCT event_at) AS distinct_values, CAST(min(event_at) AS VARCHAR) AS min_value, CAST(max(event_at) AS VARCHAR) AS max_value
FROM order_feed
UNION ALL
SELECT 3 AS i, 'city_id' AS column_name, count(*) AS rows, count(*) - count(city_id) AS nulls,
       count(DISTINCT city_id) AS distinct_values, CAST(min(city_id) AS VARCHAR) AS min_value, CAST(max(city_id) AS VARCHAR) AS max_value
FROM order_feed
UNION ALL
SELECT 4 AS i, 'city_name' AS column_name, count(*) AS rows, count(*) - count(city_name) AS nulls,
       count(DISTINCT city_name) AS distinct_values, CAST(min(city_name) AS VARCHAR) AS min_value, CAST(max(city_name) AS VARCHAR) AS max_value
FROM order_feed
UNION ALL
SELECT 5 AS i, 'customer_id' AS column_name, count(*) AS rows, count(*) - count(customer_id) AS nulls,
       count(DISTINCT customer_id) AS distinct_values, CAST(min(customer_id) AS VARCHAR) AS min_value, CAST(max(customer_id) AS VARCHAR) AS max_value
FROM order_feed
UNION ALL
SELECT 6 AS i, 'first_name' AS column_name, count(*) AS rows, count(*) - count(first_name) AS nulls,
       count(DISTINCT first_name) AS distinct_values, CAST(min(first_name) AS VARCHAR) AS min_value, CAST(max(first_name) AS VARCHAR) AS max_value
FROM order_feed
UNION ALL
SELECT 7 AS i, 'last_name' AS column_name, count(*) AS rows, count(*) - count(last_name) AS nulls,
       count(DISTINCT last_name) AS distinct_values, CAST(min(last_name) AS VARCHAR) AS min_value, CAST(max(last_name) AS VARCHAR) AS max_value
FROM order_feed
UNION ALL
SELECT 8 AS i, 'item_id' AS column_name, count(*) AS rows, count(*) - count(item_id) AS nulls,
       count(DISTINCT item_id) AS distinct_values, CAST(min(item_id) AS VARCHAR) AS min_value, CAST(max(item_id) AS VARCHAR) AS max_value
FROM order_feed
UNION ALL
SELECT 9 AS i, 'item_name' AS column_name, count(*) AS rows, count(*) - count(item_name) AS nulls,
       count(DISTINCT item_name) AS distinct_values, CAST(min(item_name) AS VARCHAR) AS min_value, CAST(max(item_name) AS VARCHAR) AS max_value
FROM order_feed
UNION ALL
SELECT 10 AS i, 'quantity' AS column_name, count(*) AS rows, count(*) - count(quantity) AS nulls,
       count(DISTINCT quantity) AS distinct_values, CAST(min(quantity) AS VARCHAR) AS min_value, CAST(max(quantity) AS VARCHAR) AS max_value
FROM order_feed
UNION ALL
SELECT 11 AS i, 'payment_amount' AS column_name, count(*) AS rows, count(*) - count(payment_amount) AS nulls,
       count(DISTINCT CASE WHEN payment_amount = 0 THEN 0.0 ELSE payment_amount END) AS distinct_values, CAST(min(payment_amount) AS VARCHAR) AS min_value, CAST(max(payment_amount) AS VARCHAR) AS max_value
FROM order_feed
UNION ALL
SELECT 12 AS i, 'status' AS column_name, count(*) AS rows, count(*) - count(status) AS nulls,
       count(DISTINCT status) AS distinct_values, CAST(min(status) AS VARCHAR) AS min_value, CAST(max(status) AS VARCHAR) AS max_value
FROM order_feed
)
