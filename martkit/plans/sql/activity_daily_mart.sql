WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY uniq_id
        ORDER BY report_date DESC,
                 ((uniq_id IS NULL)::INT + (report_date IS NULL)::INT + (event_at IS NULL)::INT + (action_id IS NULL)::INT
                  + (customer_id IS NULL)::INT + (quantity IS NULL)::INT) ASC,
                 event_at DESC NULLS LAST, customer_id DESC NULLS LAST, action_id DESC NULLS LAST, quantity DESC NULLS LAST) AS rn
    FROM activity_feed
), act AS (SELECT * FROM ranked WHERE rn = 1)
SELECT event_at::DATE AS day, action_id, count(*) AS actions, count(DISTINCT customer_id) AS customers,
       sum(quantity)::BIGINT AS quantity
FROM act GROUP BY ALL
