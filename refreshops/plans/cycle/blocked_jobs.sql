WITH waits AS (
    SELECT job_name, count(*) AS blocker_count,
           string_agg(precedent_job_name, '|' ORDER BY precedent_job_name) AS blockers
    FROM refresh_job_precedence
    WHERE precedent_job_name NOT IN (SELECT job_name FROM {{completed_jobs}})
    GROUP BY job_name
)
SELECT * EXCLUDE (attempt_count) FROM {{pending_refreshes}} JOIN waits USING (job_name)
