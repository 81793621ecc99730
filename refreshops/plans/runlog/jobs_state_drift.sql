WITH latest AS (
    SELECT * FROM executions WHERE start_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY job_name ORDER BY start_time DESC, end_time DESC, result DESC) = 1
)
SELECT job_name,
       CASE WHEN jobs.job_name IS NULL THEN 'missing_state'
            WHEN latest.job_name IS NULL AND jobs.start_time IS NOT NULL THEN 'missing_run'
            WHEN latest.job_name IS NULL THEN NULL
            WHEN jobs.start_time IS DISTINCT FROM latest.start_time THEN 'other_run'
            WHEN jobs.end_time IS DISTINCT FROM latest.end_time
              OR jobs.result IS DISTINCT FROM latest.result THEN 'other_outcome' END AS problem,
       jobs.start_time AS state_start, jobs.result AS state_result,
       latest.start_time AS log_start, latest.result AS log_result
FROM jobs FULL JOIN latest USING (job_name)
WHERE problem IS NOT NULL
