SELECT job_name, execution_id, job_type, object_type,
       COLUMNS(['start_time', 'end_time', 'created_at']) AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/Warsaw',
       result, error_message, date_diff('minute', start_time, end_time) AS duration_minutes
FROM jobs
