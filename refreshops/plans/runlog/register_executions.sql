WITH seen AS {{registered_runs}}
SELECT * FROM executions ANTI JOIN seen USING (job_name, start_time)
UNION ALL
SELECT seen.* REPLACE (executions.created_at AS created_at)
FROM seen JOIN executions USING (job_name, start_time)
UNION ALL
SELECT * FROM seen ANTI JOIN executions USING (job_name, start_time)
