SELECT *, row_number() OVER (ORDER BY called_at, call_id) AS turn
FROM (SELECT DISTINCT * FROM log_calls WHERE execution_id IS NOT NULL AND job_name IS NOT NULL)
