WITH job AS (
    SELECT workspace_id,
           job_name IN (SELECT job_name FROM {{completed_jobs}}) AS done,
           job_name IN (SELECT job_name FROM {{blocked_jobs}}) AS waits
    FROM refresh_jobs
)
SELECT workspace_id, count(*) AS jobs, count(*) FILTER (done) AS completed,
       count(*) FILTER (NOT done) AS pending, count(*) FILTER (waits) AS blocked,
       count(*) FILTER (NOT done AND NOT waits) AS ready, count(*) FILTER (NOT done) = 0 AS finished
FROM job
GROUP BY ROLLUP (workspace_id)
