SELECT workspace_id, last_modified_on, job_name, last_modified_by
FROM refresh_jobs
WHERE last_modified_on IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY workspace_id ORDER BY last_modified_on DESC, job_name) = 1
