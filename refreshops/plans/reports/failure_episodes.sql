WITH runs AS (
    SELECT job_name, start_time, bool_or(result = 'Error') AS failed
    FROM executions WHERE result IN ('OK', 'Error') AND start_time IS NOT NULL GROUP BY ALL
),
streaks AS (
    SELECT *, count(*) FILTER (NOT failed) OVER in_order AS streak, lead(start_time) OVER in_order AS next
    FROM runs
    WINDOW in_order AS (PARTITION BY job_name ORDER BY start_time)
)
SELECT job_name, min(start_time) AS first_failure, max(start_time) AS last_failure,
       count(*) AS failures, last(next ORDER BY start_time) AS recovered_at,
       (epoch_us(recovered_at) - epoch_us(first_failure)) // 1000000 AS recovery_seconds
FROM streaks
WHERE failed
GROUP BY job_name, streak
