SELECT job_name, count(*) AS attempts, count(*) FILTER (result = 'Error') AS failed_attempts
FROM executions
WHERE start_time >= TIMESTAMP '2026-03-29 22:00:00'
GROUP BY job_name
