WITH done AS (
    SELECT DISTINCT job_name, (end_time - INTERVAL 22 HOUR)::DATE + INTERVAL 22 HOUR AS cycle_start
    FROM executions WHERE result = 'OK' AND end_time IS NOT NULL
),
cycles AS (SELECT cycle_start, list(job_name) AS names FROM done GROUP BY cycle_start),
counts AS (
    SELECT cycle_start,
           (SELECT count(*) FROM refresh_jobs WHERE list_contains(names, job_name)) AS completed,
           (SELECT count(DISTINCT job_name)
            FROM refresh_jobs JOIN refresh_job_precedence USING (job_name)
            WHERE NOT list_has_any(names, [job_name, precedent_job_name])) AS blocked
    FROM cycles
)
SELECT *, (SELECT count(*) FROM refresh_jobs) - completed - blocked AS ready FROM counts
