WITH days AS (
    SELECT report_date, count(*) AS n, count(*) - count(customer_id) AS without_customer, count(DISTINCT uniq_id) AS ids,
           count(*) FILTER (WHERE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'refunded') AS refunded,
           avg(payment_amount) AS avg_payment
    FROM order_feed GROUP BY report_date
), metrics AS (
    SELECT report_date, 'rows' AS metric, n::DOUBLE AS value FROM days
    UNION ALL SELECT report_date, 'customer_null_share', without_customer / n FROM days
    UNION ALL SELECT report_date, 'repeat_share', (n - ids) / n FROM days
    UNION ALL SELECT report_date, 'refund_share', refunded / n FROM days
    UNION ALL SELECT report_date, 'avg_payment', avg_payment FROM days
), based AS (
    SELECT *, CASE WHEN count(*) OVER w = 28 THEN avg(value) OVER w END AS baseline_mean,
           CASE WHEN count(*) OVER w = 28 THEN stddev_pop(value) OVER w END AS baseline_stddev
    FROM metrics WINDOW w AS (PARTITION BY metric ORDER BY report_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT *, coalesce(abs(value - baseline_mean) > 3 * baseline_stddev AND abs(value - baseline_mean) >= 1e-9, false) AS alert
FROM based
