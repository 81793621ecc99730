WITH failures AS (
    SELECT job_name, start_time, try_cast(error_message AS JSON) -> '$.errorDescription' AS field,
           coalesce(if(json_type(field) = 'VARCHAR', field ->> '$', error_message), '') AS text
    FROM executions
    WHERE result IN ('Error', 'Failed')
)
SELECT regexp_replace(split_part(text, chr(10), 1), '[[:alnum:]]*[0-9][[:alnum:]]*', '#', 'g') AS pattern,
       count(*) AS failures, count(DISTINCT job_name) AS jobs,
       min(start_time) AS first_seen, max(start_time) AS last_seen
FROM failures
GROUP BY pattern
