WITH RECURSIVE reach (origin, target) AS (
    SELECT job_name, precedent_job_name FROM refresh_job_precedence
    UNION
    SELECT origin, precedent_job_name FROM reach JOIN refresh_job_precedence ON job_name = target
)
SELECT there.origin AS job_name, min(there.target) AS cycle_id, count(*) AS cycle_size
FROM reach there JOIN reach back ON back.origin = there.target AND back.target = there.origin
GROUP BY there.origin
