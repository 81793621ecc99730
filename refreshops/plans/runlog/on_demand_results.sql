SELECT poll_id, pipeline_run_id AS execution_id, job_name, object_type, item_status, start_time,
       end_time, error_message, result,
       EXISTS (FROM executions logged
               WHERE logged.job_name = run.job_name AND logged.start_time = run.start_time) AS known_run
FROM {{polled_runs}} run
WHERE kind = 'on_demand' AND place = 1 AND item_status IS NOT NULL
