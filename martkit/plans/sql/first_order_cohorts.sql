WITH active AS (
    SELECT DISTINCT shopper_id, date_trunc('month', order_ts)::DATE AS month FROM shop_orders
    WHERE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'closed' AND shopper_id IS NOT NULL
), cohort AS (SELECT shopper_id, min(month) AS cohort_month FROM active GROUP BY shopper_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohort GROUP BY cohort_month)
SELECT c.cohort_month, date_diff('month', c.cohort_month, a.month)::BIGINT AS months_after,
       count(*) AS active_shoppers, any_value(s.cohort_size) AS cohort_size,
       count(*) / any_value(s.cohort_size) AS retention
FROM active a JOIN cohort c USING (shopper_id) JOIN sizes s USING (cohort_month)
GROUP BY c.cohort_month, months_after
