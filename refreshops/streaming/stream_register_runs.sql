WITH reported AS (
    SELECT * FROM {{polled_runs}} WHERE kind = 'history' AND eligible
    QUALIFY place = min(place) OVER (PARTITION BY poll_id)
)
SELECT job_name, start_time, execution_id, end_time, result, error_message,
       min(polled_at) OVER (PARTITION BY job_name, start_time) AS created_at
FROM reported
WHERE start_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY job_name, start_time ORDER BY polled_at DESC, poll_id DESC) = 1
