WITH cycles AS (
    SELECT execution_id, count(DISTINCT job_name) AS jobs, min(start_time) AS first_start,
           max(end_time) AS last_end,
           count(DISTINCT job_name) FILTER (result IN ('OK', 'Success')) AS good,
           count(DISTINCT job_name) FILTER (result IN ('Error', 'Failed')) AS bad,
           count(DISTINCT job_name) FILTER (result IN ('OK', 'Success', 'Error', 'Failed')) AS ended
    FROM executions
    GROUP BY execution_id
)
SELECT execution_id, jobs, first_start, last_end, ended - bad AS clean_jobs,
       good + bad - ended AS retried_jobs, ended - good AS failed_jobs, jobs - ended AS other_jobs
FROM cycles
WHERE jobs > 1
