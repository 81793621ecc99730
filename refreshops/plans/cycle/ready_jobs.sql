SELECT *, job_name IN (SELECT job_name FROM {{sharepoint_sites}}) AS throttled
FROM {{pending_refreshes}}
ANTI JOIN {{blocked_jobs}} USING (job_name)
