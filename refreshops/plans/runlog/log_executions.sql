WITH calls AS {{ordered_calls}},
logged AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no FROM (
        SELECT *, 0 AS since FROM executions
        UNION ALL BY NAME
        SELECT execution_id, job_name, called_at AS start_time, called_at AS created_at, turn AS since
        FROM calls WHERE action = 'start')
),
endings AS (
    SELECT row_no, max(called_at) AS ended_at, last(action ORDER BY turn) AS ended_by,
           last([calls.error_message] ORDER BY turn) FILTER (action = 'failure') AS told
    FROM logged JOIN calls USING (execution_id)
    WHERE action IN ('success', 'failure') AND turn > since
    GROUP BY row_no
)
SELECT execution_id, job_name, start_time, coalesce(ended_at, end_time) AS end_time,
       CASE ended_by WHEN 'success' THEN 'Success' WHEN 'failure' THEN 'Failed' ELSE result END AS result,
       coalesce(told, [error_message])[1] AS error_message, created_at, object_type, job_type
FROM logged LEFT JOIN endings USING (row_no)
