WITH calls AS (
    SELECT *, max(called_at) FILTER (action = 'start') OVER (PARTITION BY job_name) AS last_start
    FROM {{ordered_calls}}
    WHERE action IN ('start', 'success', 'failure')
    QUALIFY turn = max(turn) OVER (PARTITION BY job_name)
)
SELECT * FROM jobs ANTI JOIN calls USING (job_name)
UNION ALL
SELECT job_name, calls.execution_id, coalesce(last_start, jobs.start_time),
       if(action = 'start', NULL, called_at),
       CASE action WHEN 'success' THEN 'Success' WHEN 'failure' THEN 'Failed' END,
       if(action = 'failure', calls.error_message, NULL), called_at,
       if(jobs.job_name IS NULL, 'Pipeline', jobs.job_type),
       if(jobs.job_name IS NULL, 'Pipeline', jobs.object_type)
FROM calls LEFT JOIN jobs USING (job_name)
