WITH runs AS (SELECT * FROM {{registered_runs}} WHERE start_time IS NOT NULL),
done AS (SELECT job_name FROM runs WHERE result = 'OK' AND end_time >= TIMESTAMP '2026-03-30 22:00:00')
SELECT job_name,
       (SELECT count(*) FROM runs
        WHERE runs.job_name = job.job_name AND result = 'Error'
          AND start_time >= TIMESTAMP '2026-03-30 22:00:00') AS attempt_count,
       job_name IN (SELECT job_name FROM refresh_job_precedence
                    WHERE precedent_job_name NOT IN (FROM done)) AS blocked
FROM refresh_jobs job
WHERE job_name NOT IN (FROM done)
