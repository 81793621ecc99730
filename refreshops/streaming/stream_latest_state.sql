WITH calls AS (
    SELECT *, action = 'register' AS registers, turn = min(turn) OVER (PARTITION BY job_name) AS opens
    FROM {{ordered_calls}}
    WHERE action IN ('start', 'success', 'failure', 'register')
)
SELECT job_name, last(execution_id ORDER BY turn) AS execution_id,
       last(if(registers, start_time, called_at) ORDER BY turn)
           FILTER (registers OR action = 'start') AS start_time,
       last(CASE WHEN registers THEN end_time WHEN action <> 'start' THEN called_at END
            ORDER BY turn) AS end_time,
       last(CASE action WHEN 'register' THEN result WHEN 'success' THEN 'Success'
                        WHEN 'failure' THEN 'Failed' END ORDER BY turn) AS result,
       last(if(registers OR action = 'failure', error_message, NULL) ORDER BY turn) AS error_message,
       max(called_at) FILTER (opens OR NOT registers) AS created_at,
       any_value(CASE WHEN registers THEN job_type WHEN opens THEN 'Pipeline' END
                 ORDER BY turn DESC) AS job_type,
       any_value(CASE WHEN registers THEN object_type WHEN opens THEN 'Pipeline' END
                 ORDER BY turn DESC) AS object_type
FROM calls
GROUP BY job_name
