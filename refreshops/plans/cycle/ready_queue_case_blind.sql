WITH runs AS (
    SELECT lower(rtrim(job_name, ' ')) AS name, lower(rtrim(result, ' ')) AS result,
           start_time >= TIMESTAMP '2026-03-29 22:00:00' AS started,
           end_time >= TIMESTAMP '2026-03-29 22:00:00' AS ended
    FROM executions
),
done AS (SELECT name FROM runs WHERE result = 'ok' AND ended),
waiting AS (
    SELECT lower(rtrim(job_name, ' ')) FROM refresh_job_precedence
    WHERE lower(rtrim(precedent_job_name, ' ')) NOT IN (FROM done)
),
ready AS (
    SELECT name, job_name, priority,
           (SELECT count(*) FROM runs
            WHERE runs.name = job.name AND result = 'error' AND started) AS attempt_count,
           name IN (SELECT lower(rtrim(job_name, ' ')) FROM {{sharepoint_sites}}) AS throttled
    FROM (SELECT *, lower(rtrim(job_name, ' ')) AS name FROM refresh_jobs) job
    WHERE name NOT IN (FROM done) AND name NOT IN (FROM waiting)
)
SELECT * EXCLUDE (name) FROM ready
QUALIFY NOT throttled
     OR row_number() OVER (PARTITION BY throttled ORDER BY attempt_count, priority, name, job_name) <= 2
