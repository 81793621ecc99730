SELECT job.* EXCLUDE (deleted, last_modified_by, last_modified_on),
       coalesce(failed_attempts, 0) AS attempt_count
FROM refresh_jobs job
LEFT JOIN {{failed_attempts}} USING (job_name)
ANTI JOIN {{completed_jobs}} USING (job_name)
