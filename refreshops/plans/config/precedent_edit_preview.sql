WITH preview AS (SELECT * FROM {{trimmed_requests}} WHERE action = 'preview'),
kept AS (
    SELECT request_id, precedent_job_name AS name
    FROM preview JOIN refresh_job_precedence USING (job_name)
    WHERE mode IN ('No Change', 'Append') OR (mode = 'Remove' AND NOT list_contains(precedents, name))
    UNION
    SELECT request_id, unnest(precedents) FROM preview WHERE mode IN ('Append', 'Replace')
)
SELECT request_id, job_name, coalesce(number, job.priority) AS new_priority,
       coalesce(string_agg(name, chr(10) ORDER BY name),
                if(mode IN ('No Change', 'Clear'), 'No precedents', NULL)) AS display_text,
       coalesce(string_agg(name, '|' ORDER BY name), '') AS value_text
FROM preview JOIN refresh_jobs job USING (job_name) LEFT JOIN kept USING (request_id)
GROUP BY request_id, job_name, new_priority, mode
