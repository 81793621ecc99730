SELECT job_name, execution_id, start_time, end_time, result, error_message, created_at,
       if(request_id IS NULL, job_type, 'Platform') AS job_type,
       if(request_id IS NULL, jobs.object_type, saved.object_type) AS object_type
FROM jobs FULL JOIN {{last_saves}} saved USING (job_name)
