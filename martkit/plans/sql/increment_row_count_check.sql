WITH a AS (
    SELECT file_name, count(*) FILTER (WHERE line_no > 1) AS data_lines FROM landing_lines GROUP BY file_name
)
SELECT 'row_count:' || m.file_name AS check_name, coalesce(a.data_lines, 0)::DOUBLE AS observed,
       m.expected_rows::DOUBLE AS expected, coalesce(a.data_lines, 0) = m.expected_rows AS passed, m.required AS blocking
FROM landing_files m LEFT JOIN a USING (file_name) WHERE m.expected_rows IS NOT NULL
