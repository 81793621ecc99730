-- Each configured job that lies on a cycle of configured jobs, paired with all that it leads to.
WITH RECURSIVE steps AS {{configured_steps}},
reach (origin, job_name) AS (
    SELECT above, below FROM steps
    UNION
    SELECT origin, below FROM reach JOIN steps ON above = job_name
)
SELECT * FROM reach WHERE origin IN (SELECT origin FROM reach WHERE origin = job_name)
