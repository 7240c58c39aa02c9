WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY uniq_id
        ORDER BY report_date DESC, ((uniq_id IS NULL)::INT + (report_date IS NULL)::INT + (event_at IS NULL)::INT + (city_id IS NULL)::INT + (city_name IS NULL)::INT + (customer_id IS NULL)::INT + (first_name IS NULL)::INT + (last_name IS NULL)::INT + (item_id IS NULL)::INT + (item_name IS NULL)::INT + (quantity IS NULL)::INT + (payment_amount IS NULL)::INT + (status IS NULL)::INT) ASC,
                 event_at DESC NULLS LAST, customer_id DESC NULLS LAST, payment_amount DESC NULLS LAST,
                 city_id DESC NULLS LAST, city_name DESC NULLS LAST, first_name DESC NULLS LAST,
                 last_name DESC NULLS LAST, item_id DESC NULLS LAST, item_name DESC NULLS LAST,
                 quantity DESC NULLS LAST, status DESC NULLS LAST) AS rn
    FROM order_feed
),
cur AS (
    SELECT uniq_id, report_date, event_at, city_id, regexp_replace(city_name, '^\s+|\s+$', '', 'g') AS city_name, customer_id,
           regexp_replace(first_name, '^\s+|\s+$', '', 'g') AS first_name, regexp_replace(last_name, '^\s+|\s+$', '', 'g') AS last_name, item_id,
           regexp_replace(item_name, '^\s+|\s+$', '', 'g') AS item_name, quantity, payment_amount,
           coalesce(lower(regexp_replace(status, '^\s+|\s+$', '', 'g')), 'shipped') AS status
    FROM ranked WHERE rn = 1
), actions AS (
    SELECT *, row_number() OVER (
        PARTITION BY uniq_id
        ORDER BY report_date DESC,
                 ((uniq_id IS NULL)::INT + (report_date IS NULL)::INT + (event_at IS NULL)::INT + (action_id IS NULL)::INT
                  + (customer_id IS NULL)::INT + (quantity IS NULL)::INT) ASC,
                 event_at DESC NULLS LAST, customer_id DESC NULLS LAST, action_id DESC NULLS LAST, quantity DESC NULLS LAST) AS rn
    FROM activity_feed
), act AS (SELECT * FROM actions WHERE rn = 1), sales AS (
    SELECT uniq_id, customer_id, event_at, payment_amount FROM cur
    WHERE status = 'shipped' AND customer_id IS NOT NULL AND event_at IS NOT NULL
), last AS (
    SELECT s.uniq_id, max(ROW(a.event_at, a.action_id)) AS last
    FROM sales s JOIN act a ON a.customer_id = s.customer_id AND a.event_at BETWEEN s.event_at - INTERVAL 7 DAY AND s.event_at
    GROUP BY s.uniq_id
)
SELECT s.event_at::DATE AS day, last[2] AS action_id, count(*) AS sales, count(DISTINCT customer_id) AS customers,
       coalesce(sum(payment_amount), 0) AS revenue, avg(date_diff('microsecond', last[1], s.event_at) / 3.6e9) AS avg_hours
FROM sales s LEFT JOIN last USING (uniq_id) GROUP BY ALL
