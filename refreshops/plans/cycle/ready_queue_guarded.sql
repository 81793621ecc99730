WITH done AS (
    SELECT job_name FROM executions
    WHERE result IN ('OK', 'Success') AND end_time >= TIMESTAMP '2026-03-29 22:00:00'
)
SELECT job_name, priority, coalesce(failed_attempts, 0) AS attempt_count,
       if(failed_attempts >= 3, 'exhausted', 'ready') AS state
FROM refresh_jobs
LEFT JOIN {{failed_attempts}} USING (job_name)
WHERE deleted IS NULL
  AND job_name NOT IN (FROM done)
  AND job_name NOT IN (
      SELECT job_name FROM refresh_job_precedence WHERE precedent_job_name NOT IN (FROM done))
