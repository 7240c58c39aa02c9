WITH declared AS (
    SELECT report_date, CASE WHEN count(*) = count(declared_rows) THEN sum(declared_rows) END AS expected
    FROM feed_increments GROUP BY report_date
), held AS (
    SELECT report_date, count(*) AS observed FROM order_feed GROUP BY report_date
)
SELECT report_date, 'increment_rows' AS check_name, coalesce(observed, 0)::DOUBLE AS observed, expected::DOUBLE AS expected,
       coalesce(coalesce(observed, 0) = expected, false) AS passed, true AS blocking
FROM declared FULL JOIN held USING (report_date)
