SELECT axis_datetime, job_name, count(*) AS active
FROM {{timeline_points}}
WHERE job_name IS NOT NULL
GROUP BY ALL
