WITH RECURSIVE steps AS {{configured_steps}},
links AS (SELECT above AS one, below AS other FROM steps UNION SELECT below, above FROM steps),
reach (origin, job_name) AS (
    SELECT job_name, job_name FROM refresh_jobs
    UNION
    SELECT origin, other FROM reach JOIN links ON one = job_name WHERE origin < other
)
SELECT job_name, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reach
GROUP BY job_name
