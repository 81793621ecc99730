WITH tree AS {{refresh_tree}},
endless AS (SELECT job_name FROM {{jobs_behind_cycles}} WHERE origin IN (SELECT job_name FROM tree))
SELECT job_name, min(level) AS min_level,
       max(level) FILTER (job_name NOT IN (FROM endless)) AS max_level
FROM tree
GROUP BY job_name
