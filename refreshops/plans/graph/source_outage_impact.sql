WITH RECURSIVE reads AS (
    SELECT DISTINCT datasource_type, datasource_connection, job_name,
           dense_rank() OVER (ORDER BY datasource_type, datasource_connection) AS source
    FROM refresh_job_sources SEMI JOIN refresh_jobs USING (job_name)
), search (source, target, steps) USING KEY (source, target) AS (
    SELECT source, job_name, 0 FROM reads
    UNION ALL
    SELECT DISTINCT front.source, job_name, front.steps + 1
    FROM search front
    JOIN refresh_job_precedence ON precedent_job_name = front.target
    SEMI JOIN refresh_jobs USING (job_name)
    ANTI JOIN recurring.search seen ON seen.source = front.source AND seen.target = job_name
)
SELECT datasource_type, datasource_connection, count(*) FILTER (steps = 0) AS readers,
       count(*) AS affected_jobs, count(DISTINCT workspace_id) AS affected_workspaces,
       min(priority) AS top_priority, max(steps) AS depth
FROM search
JOIN refresh_jobs ON job_name = target
JOIN (SELECT DISTINCT source, datasource_type, datasource_connection FROM reads) USING (source)
GROUP BY ALL
