SELECT request_id, request.job_name,
       coalesce(error, if(job.job_name IS NULL, 'not_found', 'dispatched')) AS outcome,
       job.workspace_id, job.object_id, job.object_type,
       CASE job.object_type
           WHEN 'Dataflow' THEN 'Refresh' WHEN 'DataPipeline' THEN 'Pipeline'
           WHEN 'CopyJob' THEN 'Execute' WHEN 'SemanticModel' THEN 'DefaultJob'
           WHEN 'Notebook' THEN 'RunNotebook' ELSE job.object_type END AS run_type
FROM {{checked_requests}} request
LEFT JOIN refresh_jobs job ON job.job_name = request.job_name AND job.deleted IS NULL AND error IS NULL
WHERE action = 'trigger'
