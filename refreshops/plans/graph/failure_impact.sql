WITH RECURSIVE pending AS (SELECT job_name FROM {{pending_refreshes}}),
search (origin, target, steps) USING KEY (origin, target) AS (
    SELECT job_name, job_name, 0 FROM pending SEMI JOIN {{error_jobs}} USING (job_name)
    UNION ALL
    SELECT DISTINCT front.origin, job_name, front.steps + 1
    FROM search front
    JOIN refresh_job_precedence ON precedent_job_name = front.target
    SEMI JOIN pending USING (job_name)
    ANTI JOIN recurring.search seen ON seen.origin = front.origin AND seen.target = job_name
)
SELECT origin AS job_name, count(*) FILTER (steps > 0) AS held_up,
       count(*) FILTER (steps = 1) AS held_directly, max(steps) AS depth
FROM search
GROUP BY origin
