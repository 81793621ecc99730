WITH kept AS (
    SELECT * FROM (SELECT DISTINCT * FROM executions)
    QUALIFY start_time IS NULL OR row_number() OVER (
        PARTITION BY job_name, start_time
        ORDER BY end_time DESC, created_at DESC, result DESC, execution_id DESC, error_message DESC,
                 object_type DESC, job_type DESC) = 1
)
SELECT * FROM kept
QUALIFY (result = 'NeverRun' AND start_time < max(start_time) OVER (PARTITION BY job_name)) IS NOT TRUE
