WITH RECURSIVE walks (names) AS (
    SELECT [job_name] FROM refresh_jobs ANTI JOIN refresh_job_precedence USING (job_name)
    UNION ALL
    SELECT list_append(names, below)
    FROM walks JOIN {{configured_steps}} ON above = names[-1]
    WHERE NOT list_contains(names, below)
)
SELECT len(names)::INTEGER - 1 AS level, job_name,
       repeat('  · ', len(names) - 1) || object_name AS indented_name,
       object_type, workspace_name, priority, array_to_string(names, ' > ') AS full_path
FROM walks JOIN refresh_jobs ON job_name = names[-1]
