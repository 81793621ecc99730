WITH history AS (
    SELECT *, 0 AS turn, true AS defines, true AS switches FROM refresh_jobs
    UNION ALL
    SELECT job_name, workspace_id, workspace_name, object_type, object_id, object_name, number,
           if(action = 'delete', requested_at::DATE, NULL), modified_by,
           if(action = 'delete', requested_at,
              date_trunc('second', requested_at + INTERVAL 500 MILLISECOND)),
           row_number() OVER (ORDER BY requested_at, request_id), action = 'save', action <> 'save'
    FROM {{checked_requests}}
    WHERE error IS NULL AND action <> 'trigger'
),
applied AS (SELECT * FROM history QUALIFY bool_or(defines) OVER (PARTITION BY job_name ORDER BY turn))
SELECT job_name,
       last(COLUMNS('^(workspace_.*|object_.*|priority)$') ORDER BY turn) FILTER (defines),
       last(deleted ORDER BY turn) FILTER (switches) AS deleted,
       last(COLUMNS('^last_modified_.*') ORDER BY turn)
FROM applied
GROUP BY job_name
