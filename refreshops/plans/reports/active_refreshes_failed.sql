SELECT axis_datetime, nullif(count(job_name), 0) AS active,
       nullif(count(*) FILTER (result = 'Error'), 0) AS active_failed
FROM {{timeline_points}}
GROUP BY axis_datetime
