SELECT workspace_id, count(*) AS job_count, max(last_modified_on) AS last_modified_on,
       if(count(DISTINCT [workspace_name]) = 1, min(workspace_name), NULL) AS workspace_name,
       if(count(DISTINCT [object_type]) = 1, min(object_type), NULL) AS object_type,
       if(count(DISTINCT [priority]) = 1, min(priority), NULL) AS priority,
       if(count(DISTINCT [last_modified_by]) = 1, min(last_modified_by), NULL) AS last_modified_by,
       coalesce(string_agg(job_name, '|' ORDER BY job_name) FILTER (deleted IS NOT NULL), '')
           AS deleted_jobs
FROM refresh_jobs
GROUP BY workspace_id
