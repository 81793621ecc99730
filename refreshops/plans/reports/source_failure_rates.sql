SELECT datasource_type, datasource_connection, count(DISTINCT job_name) AS jobs,
       count(result) AS runs, count(*) FILTER (result = 'Error') AS errors,
       errors / nullif(runs, 0) AS error_rate,
       count(DISTINCT job_name) FILTER (result = 'Error') AS failing_jobs
FROM (SELECT DISTINCT datasource_type, datasource_connection, job_name FROM refresh_job_sources)
LEFT JOIN (SELECT job_name, result FROM executions WHERE result IN ('OK', 'Error')) USING (job_name)
GROUP BY datasource_type, datasource_connection
