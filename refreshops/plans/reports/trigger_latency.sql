SELECT attempt_log_id, attempt.job_name, logged_at, min(run.start_time) AS start_time,
       epoch_us(min(run.start_time)) - epoch_us(logged_at) AS latency_micros
FROM refresh_attempt_log attempt
LEFT JOIN (SELECT * FROM executions WHERE result IS DISTINCT FROM 'NeverRun') run
    ON run.job_name = attempt.job_name
   AND run.start_time BETWEEN logged_at AND logged_at + INTERVAL 1 HOUR
WHERE phase IN ('trigger_refresh_post', '''trigger_refresh_post''')
  AND (http_status IS NULL OR http_status[1] NOT IN ('4', '5'))
GROUP BY attempt_log_id, attempt.job_name, logged_at
