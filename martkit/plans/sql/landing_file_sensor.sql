WITH a AS (
    SELECT file_name, min(arrived_at) AS arrived_at, count(*) FILTER (WHERE line_no > 1) AS data_lines
    FROM landing_lines GROUP BY file_name
), j AS (
    SELECT m.file_name, m.business_date, a.arrived_at IS NOT NULL AS arrived, a.arrived_at,
           a.arrived_at IS NOT NULL AND a.arrived_at <= m.due_at AS on_time,
           coalesce(a.data_lines, 0) AS data_lines, m.required
    FROM landing_files m LEFT JOIN a USING (file_name)
), s AS (
    SELECT *, CASE WHEN NOT arrived THEN 'missing' WHEN data_lines = 0 THEN 'header_only'
                   WHEN NOT on_time THEN 'late' ELSE 'ready' END AS state FROM j
)
SELECT file_name, business_date, arrived, arrived_at, on_time, data_lines, state,
       required AND state IN ('missing', 'header_only') AS blocks_run
FROM s
