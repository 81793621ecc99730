WITH known AS (SELECT job_name FROM refresh_jobs),
counts AS (
    SELECT count(DISTINCT job_name) FILTER (job_name NOT IN (FROM known)) AS n,
           count(DISTINCT precedent_job_name) FILTER (precedent_job_name NOT IN (FROM known))
               AS unknown_precedents
    FROM refresh_job_precedence
)
SELECT nullif(n, 0) AS unmapped,
       format('{:,} job_name not mapped in refresh_job_precedence', n) AS title,
       format('{:,} values missing in refresh_jobs', n) AS subtitle,
       if(n > 0, title || chr(10), '') AS data_problems, unknown_precedents
FROM counts
