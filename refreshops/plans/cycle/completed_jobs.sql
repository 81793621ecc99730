SELECT job_name, max(end_time) AS last_success_end_time,
       count(*) AS successful_executions_since_cutoff
FROM executions
WHERE result = 'OK' AND end_time >= TIMESTAMP '2026-03-29 22:00:00'
GROUP BY job_name
