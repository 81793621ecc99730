SELECT job_name, max(end_time) AS last_error_end_time, count(*) AS errors_since_cutoff
FROM executions
WHERE result = 'Error' AND end_time >= TIMESTAMP '2026-03-29 22:00:00'
GROUP BY job_name
