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
)
SELECT city_id, city_name FROM (
    SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY event_at DESC NULLS LAST, report_date DESC, uniq_id DESC) AS k
    FROM cur WHERE city_id IS NOT NULL
) WHERE k = 1
