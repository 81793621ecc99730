SELECT precedent_job_name AS above, job_name AS below
FROM refresh_job_precedence
WHERE job_name IN (SELECT job_name FROM refresh_jobs)
  AND precedent_job_name IN (SELECT job_name FROM refresh_jobs)
