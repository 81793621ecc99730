WITH runs AS (
    SELECT job_name, start_time, epoch_us(max(end_time)) - epoch_us(start_time) AS duration_micros
    FROM executions WHERE result = 'OK' AND end_time >= start_time GROUP BY job_name, start_time
)
SELECT *, quantile_disc(duration_micros, 0.5) OVER job AS median_micros, count(*) OVER job AS job_runs
FROM runs
WINDOW job AS (PARTITION BY job_name)
QUALIFY job_runs >= 10 AND duration_micros > 3 * median_micros
