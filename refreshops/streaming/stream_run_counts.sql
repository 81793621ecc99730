SELECT date_trunc('minute', start_time) AS minute_start,
       count(DISTINCT (job_name, start_time)) AS started,
       count(DISTINCT (job_name, start_time)) FILTER (result IN ('Error', 'Failed')) AS failed
FROM executions
WHERE start_time IS NOT NULL AND result IS DISTINCT FROM 'NeverRun'
GROUP BY minute_start
