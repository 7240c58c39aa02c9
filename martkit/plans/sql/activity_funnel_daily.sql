WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY uniq_id
        ORDER BY report_date DESC,
                 ((uniq_id IS NULL)::INT + (report_date IS NULL)::INT + (event_at IS NULL)::INT + (action_id IS NULL)::INT
                  + (customer_id IS NULL)::INT + (quantity IS NULL)::INT) ASC,
                 event_at DESC NULLS LAST, customer_id DESC NULLS LAST, action_id DESC NULLS LAST, quantity DESC NULLS LAST) AS rn
    FROM activity_feed
), act AS (SELECT * FROM ranked WHERE rn = 1)
SELECT event_at::DATE AS day,
       count(DISTINCT customer_id) FILTER (WHERE action_id = 1) AS step_1,
       count(DISTINCT customer_id) FILTER (WHERE action_id = 2) AS step_2,
       count(DISTINCT customer_id) FILTER (WHERE action_id = 3) AS step_3,
       count(DISTINCT customer_id) FILTER (WHERE action_id = 4) AS step_4,
       count(DISTINCT customer_id) FILTER (WHERE action_id = 5) AS step_5,
       count(DISTINCT customer_id) FILTER (WHERE action_id = 6) AS step_6,
       (count(DISTINCT customer_id) FILTER (WHERE action_id = 3))::DOUBLE
         / nullif(count(DISTINCT customer_id) FILTER (WHERE action_id = 1), 0) AS conversion
FROM act WHERE customer_id IS NOT NULL GROUP BY ALL
