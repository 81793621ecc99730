WITH calls AS {{ordered_calls}},
starts AS (
    SELECT execution_id, job_name, min(called_at) AS began FROM calls WHERE action = 'start' GROUP BY ALL
),
ends AS (
    SELECT * FROM calls WHERE action IN ('success', 'failure')
    QUALIFY turn = max(turn) OVER (PARTITION BY execution_id, job_name)
)
SELECT execution_id, job_name, began AS start_time, called_at AS end_time,
       CASE action WHEN 'success' THEN 'Success' WHEN 'failure' THEN 'Failed' END AS result,
       if(action = 'failure', error_message, NULL) AS error_message,
       CASE WHEN action IS NULL THEN 'open' WHEN began IS NULL THEN 'orphan' ELSE 'finished' END AS state
FROM starts FULL JOIN ends USING (execution_id, job_name)
