WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY uniq_id, report_date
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
), reports AS (
    SELECT DISTINCT report_date AS as_of FROM order_feed
), known AS (
    SELECT as_of, cur.*, row_number() OVER (PARTITION BY as_of, uniq_id ORDER BY report_date DESC) AS copy
    FROM reports JOIN cur ON report_date <= as_of
), totals AS (
    SELECT as_of, event_at::DATE AS date_id, sum(CASE WHEN status = 'refunded' THEN -quantity ELSE quantity END) AS quantity,
           coalesce(sum((CASE WHEN status = 'refunded' THEN -payment_amount ELSE payment_amount END)::DECIMAL(18,2)), 0) AS revenue
    FROM known WHERE copy = 1 AND event_at IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL
), every AS (
    SELECT as_of, date_id, coalesce(quantity, 0) AS quantity, coalesce(revenue, 0) AS revenue
    FROM reports CROSS JOIN (SELECT DISTINCT date_id FROM totals) LEFT JOIN totals USING (as_of, date_id)
), compared AS (
    SELECT *, quantity - coalesce(lag(quantity) OVER w, 0) AS quantity_change, revenue - coalesce(lag(revenue) OVER w, 0) AS revenue_change
    FROM every WINDOW w AS (PARTITION BY date_id ORDER BY as_of)
)
SELECT date_id, as_of AS report_date, date_diff('day', date_id, as_of) AS lag_days, quantity::BIGINT AS quantity,
       revenue::DECIMAL(18,2) AS revenue, quantity_change::BIGINT AS quantity_change, revenue_change::DECIMAL(18,2) AS revenue_change
FROM compared WHERE quantity_change <> 0 OR revenue_change <> 0
