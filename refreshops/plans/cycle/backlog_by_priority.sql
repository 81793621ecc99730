WITH steps AS (SELECT range::INTEGER AS priority FROM range(1, 11) UNION SELECT priority FROM refresh_jobs)
SELECT priority, priority BETWEEN 1 AND 10 AS on_scale, count(job_name) AS jobs,
       count(deleted) AS deleted_jobs,
       count(job_name) FILTER (last_success_end_time IS NULL) AS pending
FROM steps
LEFT JOIN refresh_jobs USING (priority)
LEFT JOIN {{completed_jobs}} USING (job_name)
GROUP BY priority
