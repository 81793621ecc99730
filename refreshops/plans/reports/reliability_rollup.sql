SELECT (3 - grouping(workspace_id) - grouping(object_type) - grouping(start_date))::INTEGER AS level,
       workspace_id, object_type, start_date, count(*) AS runs,
       count(*) FILTER (result = 'Error') AS errors, count(DISTINCT job_name) AS jobs,
       errors / runs AS error_rate,
       avg(epoch_us(end_time) - epoch_us(start_time))
           FILTER (result = 'OK' AND end_time >= start_time) / 1e6 AS mean_seconds
FROM (SELECT * EXCLUDE (object_type), start_time::DATE AS start_date FROM executions)
JOIN refresh_jobs USING (job_name)
WHERE result IN ('OK', 'Error') AND start_time IS NOT NULL
GROUP BY ROLLUP (workspace_id, object_type, start_date)
HAVING runs > 0
