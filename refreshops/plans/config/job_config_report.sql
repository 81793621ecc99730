SELECT job_name, workspace_name, object_type, object_name, priority,
       count(precedent_job_name) AS precedents,
       coalesce(string_agg(precedent_job_name, chr(10) ORDER BY precedent_job_name),
                'No precedents') AS precedent_names,
       strftime(deleted, '%Y-%m-%d') AS deleted_on,
       if(deleted IS NULL, 'Can be deleted', NULL) AS active_marker,
       last_modified_by, last_modified_on
FROM {{refresh_jobs_report}} LEFT JOIN refresh_job_precedence USING (job_name)
GROUP BY ALL
