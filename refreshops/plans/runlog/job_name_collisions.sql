WITH names AS (
    SELECT job_name FROM refresh_jobs
    UNION SELECT job_name FROM executions
    UNION SELECT job_name FROM refresh_job_sources WHERE job_name IS NOT NULL
    UNION SELECT unnest([job_name, precedent_job_name]) FROM refresh_job_precedence
)
SELECT lower(rtrim(job_name, ' ')) AS name_key, list(DISTINCT job_name ORDER BY job_name) AS spellings,
       min(refresh_jobs.job_name) AS configured_name,
       count(execution_id) FILTER (refresh_jobs.job_name IS NULL) AS stray_runs
FROM names LEFT JOIN refresh_jobs USING (job_name) LEFT JOIN executions USING (job_name)
GROUP BY name_key
HAVING len(spellings) > 1
