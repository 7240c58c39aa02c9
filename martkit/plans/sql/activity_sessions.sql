WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY uniq_id
        ORDER BY report_date DESC,
                 ((uniq_id IS NULL)::INT + (report_date IS NULL)::INT + (event_at IS NULL)::INT + (action_id IS NULL)::INT
                  + (customer_id IS NULL)::INT + (quantity IS NULL)::INT) ASC,
                 event_at DESC NULLS LAST, customer_id DESC NULLS LAST, action_id DESC NULLS LAST, quantity DESC NULLS LAST) AS rn
    FROM activity_feed
), act AS (SELECT * FROM ranked WHERE rn = 1)
, g AS (
    SELECT *, CASE WHEN lag(event_at) OVER w IS NULL
                     OR epoch_us(event_at) - epoch_us(lag(event_at) OVER w) > 30 * 60 * 1000000 THEN 1 ELSE 0 END AS start
    FROM act WHERE customer_id IS NOT NULL AND event_at IS NOT NULL
    WINDOW w AS (PARTITION BY customer_id ORDER BY event_at, uniq_id)
), s AS (
    SELECT *, sum(start) OVER (PARTITION BY customer_id ORDER BY event_at, uniq_id ROWS UNBOUNDED PRECEDING) AS session
    FROM g
)
SELECT customer_id, min(event_at) AS session_start, max(event_at) AS session_end, count(*) AS actions,
       count(*) FILTER (WHERE action_id = 6) AS purchases
FROM s GROUP BY customer_id, session
