WITH latest AS (
    SELECT poll_id, job_name, if(eligible, item_status, 'NeverRun') AS item_status,
           if(eligible, start_time, polled_at) AS start_time,
           if(eligible, end_time, polled_at) AS end_time,
           if(eligible, error_message, NULL) AS error_message,
           if(eligible, result, 'NeverRun') AS result,
           polled_at, polled_at::DATE - INTERVAL 2 HOUR AS cutoff
    FROM {{polled_runs}}
    WHERE kind = 'history'
    QUALIFY row_number() OVER (PARTITION BY poll_id ORDER BY eligible DESC, place) = 1
)
SELECT * EXCLUDE (polled_at, cutoff),
       CASE WHEN result = 'NeverRun' THEN true
            WHEN result = 'Ongoing' OR (result = 'OK' AND end_time >= cutoff) THEN false
            ELSE end_time IS NULL OR end_time < cutoff OR end_time <= polled_at - INTERVAL 1 HOUR
       END AS should_trigger
FROM latest
