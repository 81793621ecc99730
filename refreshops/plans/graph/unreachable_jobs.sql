SELECT job.job_name, job.workspace_name,
       count(*) - count(known.job_name) AS unknown_precedents,
       count(known.job_name) AS unreachable_precedents
FROM refresh_jobs job
JOIN refresh_job_precedence edge USING (job_name)
LEFT JOIN refresh_jobs known ON known.job_name = edge.precedent_job_name
WHERE job.job_name NOT IN (SELECT job_name FROM {{refresh_tree}})
GROUP BY ALL
