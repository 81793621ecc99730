WITH history AS (
    SELECT *, 0 AS turn FROM jobs
    UNION ALL BY NAME
    SELECT *, called_at AS created_at FROM {{ordered_calls}} WHERE action = 'register'
)
SELECT job_name,
       last(COLUMNS(['execution_id', 'start_time', 'end_time', 'result', 'error_message']) ORDER BY turn),
       first(created_at ORDER BY turn) AS created_at,
       any_value(COLUMNS(['job_type', 'object_type']) ORDER BY turn DESC)
FROM history
GROUP BY job_name
