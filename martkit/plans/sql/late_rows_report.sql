SELECT report_date, count(*) AS rows,
       count(*) FILTER (WHERE date_diff('day', event_at::DATE, report_date) > 1) AS late_rows,
       max(date_diff('day', event_at::DATE, report_date))::BIGINT AS max_lag_days,
       count(*) FILTER (WHERE date_diff('day', event_at::DATE, report_date) > 1) / count(*) AS late_share
FROM order_feed GROUP BY report_date
