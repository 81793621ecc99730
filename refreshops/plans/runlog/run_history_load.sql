SELECT job_name, run_id, run_type, item_status, start_time, end_time, error_message, eligible,
       count(DISTINCT poll_id) OVER (PARTITION BY job_name, run_id) AS polls
FROM {{polled_runs}}
WHERE kind = 'history' AND run_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY job_name, run_id ORDER BY polled_at DESC, poll_id DESC, place) = 1
