WITH copies AS (
    SELECT DISTINCT uniq_id, report_date,
           row(event_at, city_id, city_name, customer_id, first_name, last_name, item_id, item_name, quantity, payment_amount, status) AS content
    FROM order_feed
), marked AS (
    SELECT *, min(report_date) OVER (PARTITION BY uniq_id) AS id_first,
              min(report_date) OVER (PARTITION BY uniq_id, content) AS content_first
    FROM copies
), per_id AS (
    SELECT report_date, uniq_id, bool_or(report_date > id_first) AS seen, bool_or(content_first < report_date) AS equal_earlier
    FROM marked GROUP BY report_date, uniq_id
), ids AS (
    SELECT report_date, count(*) AS distinct_ids, count(*) FILTER (WHERE seen) AS seen_before,
           count(*) FILTER (WHERE seen AND NOT equal_earlier) AS changed_copies
    FROM per_id GROUP BY report_date
)
SELECT r.report_date, r.rows, i.distinct_ids, r.rows - i.distinct_ids AS repeats_within, i.seen_before, i.changed_copies
FROM (SELECT report_date, count(*) AS rows FROM order_feed GROUP BY report_date) r JOIN ids i USING (report_date)
