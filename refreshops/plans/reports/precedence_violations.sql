WITH starts AS (
    SELECT DISTINCT job_name, start_time, precedent_job_name,
           (start_time - INTERVAL 22 HOUR)::DATE + INTERVAL 22 HOUR AS cycle_start
    FROM executions JOIN refresh_job_precedence USING (job_name)
    WHERE result IN ('OK', 'Error', 'Ongoing') AND start_time IS NOT NULL
),
successes AS (
    SELECT job_name AS name, end_time AS last_ok_end
    FROM executions WHERE result = 'OK' AND end_time IS NOT NULL
),
matched AS MATERIALIZED (
    SELECT starts.*, last_ok_end
    FROM starts ASOF LEFT JOIN successes ON name = precedent_job_name AND last_ok_end <= start_time
)
SELECT * FROM matched WHERE last_ok_end IS NULL OR last_ok_end < cycle_start
