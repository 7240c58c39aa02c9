WITH v AS (
    SELECT *, coalesce(json_valid(body), false) AS valid FROM report_calls
), j AS (
    SELECT *, CASE WHEN valid THEN body END AS valid_body FROM v
), b AS (
    SELECT *, CASE WHEN json_type(valid_body) = 'OBJECT' THEN valid_body END AS obj FROM j
), parsed AS (
    SELECT call_id, task_key, endpoint, report_date, attempt, http_status,
           json_extract_string(obj, '$.status') AS status,
           coalesce(json_extract_string(obj, '$.data.report_id'), json_extract_string(obj, '$.report_id')) AS report_id,
           json_extract_string(obj, '$.increment_id') AS increment_id,
           try_cast(json_extract_string(obj, '$.rows') AS BIGINT) AS declared_rows
    FROM b
), ok_calls AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY task_key ORDER BY call_id DESC) AS rn FROM parsed
        WHERE endpoint = 'get_increment' AND http_status = 200 AND increment_id IS NOT NULL
    ) WHERE rn = 1
), per_task AS (
    SELECT task_key, min(report_date) AS report_date,
           bool_or(endpoint = 'get_report' AND status = 'FAILED') AS failed,
           bool_or(endpoint = 'generate_report' AND http_status = 200) AS generated,
           count(*) AS calls, count(*) FILTER (WHERE attempt > 1) AS retries
    FROM parsed GROUP BY task_key
)
SELECT t.task_key, t.report_date,
       CASE WHEN o.task_key IS NOT NULL THEN 'ok' WHEN coalesce(t.failed, false) THEN 'failed'
            WHEN NOT coalesce(t.generated, false) THEN 'not_generated' ELSE 'incomplete' END AS outcome,
       o.report_id, o.increment_id, o.declared_rows, t.calls, t.retries
FROM per_task t LEFT JOIN ok_calls o USING (task_key)
