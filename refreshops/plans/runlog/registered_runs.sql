SELECT execution_id, job_name, start_time, end_time, result, error_message,
       if(start_time IS NULL, called_at, min(called_at) OVER run) AS created_at, object_type, job_type
FROM {{ordered_calls}}
WHERE action = 'register'
WINDOW run AS (PARTITION BY job_name, start_time)
QUALIFY start_time IS NULL OR turn = max(turn) OVER run
