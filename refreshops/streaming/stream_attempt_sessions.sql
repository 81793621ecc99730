WITH gaps AS (
    SELECT *, logged_at - lag(logged_at) OVER (PARTITION BY job_name ORDER BY logged_at) AS gap
    FROM refresh_attempt_log
),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY job_name ORDER BY logged_at) AS burst
    FROM gaps
)
SELECT job_name, min(logged_at) AS session_start, max(logged_at) AS session_end, count(*) AS calls,
       count(*) FILTER (phase IN ('trigger_refresh_post', '''trigger_refresh_post''')) AS triggers,
       count(*) FILTER (phase IN ('trigger_skipped', '''trigger_skipped''')) AS skips,
       count(*) FILTER (http_status[1] IN ('4', '5')) AS refused
FROM numbered
GROUP BY job_name, burst
