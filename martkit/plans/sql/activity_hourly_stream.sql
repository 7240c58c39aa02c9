WITH batch_max AS (
    SELECT report_date, max(event_at) AS m FROM activity_feed GROUP BY report_date
), marks AS (
    SELECT report_date, max(m) OVER (ORDER BY report_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 48 HOUR AS watermark
    FROM batch_max
), kept AS (
    SELECT a.* FROM activity_feed a JOIN marks USING (report_date)
    WHERE a.event_at IS NOT NULL AND (watermark IS NULL OR a.event_at >= watermark)
)
SELECT date_trunc('hour', event_at) AS hour, action_id, count(*) AS actions, sum(quantity)::BIGINT AS quantity
FROM kept GROUP BY ALL
