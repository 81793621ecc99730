WITH RECURSIVE pending AS (SELECT job_name, priority FROM {{pending_refreshes}}),
waits AS (
    SELECT * FROM refresh_job_precedence SEMI JOIN pending USING (job_name)
    WHERE precedent_job_name NOT IN (SELECT job_name FROM {{completed_jobs}})
),
reach (origin, target) AS (
    SELECT job_name, precedent_job_name FROM waits
    UNION
    SELECT origin, precedent_job_name FROM reach JOIN waits ON job_name = target
),
stuck AS (
    SELECT origin FROM reach
    WHERE target NOT IN (SELECT job_name FROM pending)
       OR target IN (SELECT origin FROM reach WHERE origin = target)
),
chains (origin, target, jobs) AS (
    SELECT job_name, job_name, 1 FROM pending WHERE job_name NOT IN (FROM stuck)
    UNION
    SELECT origin, precedent_job_name, jobs + 1 FROM chains JOIN waits ON job_name = target
)
SELECT job_name, priority, max(jobs) AS wave
FROM pending LEFT JOIN chains ON origin = job_name
GROUP BY ALL
