SELECT execution_id, job_name, start_time, error_message,
       rank() OVER (ORDER BY start_time DESC NULLS LAST) AS recency
FROM executions
WHERE result = 'Failed'
