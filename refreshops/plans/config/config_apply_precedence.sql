SELECT * FROM refresh_job_precedence ANTI JOIN {{last_saves}} USING (job_name)
UNION ALL
SELECT job_name, unnest(precedents) FROM {{last_saves}}
