WITH released AS (
    SELECT * FROM {{ready_jobs}}
    QUALIFY NOT throttled
         OR row_number() OVER (PARTITION BY throttled ORDER BY attempt_count, priority, job_name) <= 2
)
SELECT row_number() OVER (ORDER BY attempt_count, priority, job_name) AS position,
       * EXCLUDE (throttled)
FROM released
