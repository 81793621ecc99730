-- Every point of the axis with each log row that is active at it; once with nulls if none is.
SELECT tick + INTERVAL 9 HOUR AS axis_datetime, job_name, result
FROM (SELECT TIMESTAMP '2026-03-30 12:00:00' - to_minutes(range) AS tick FROM range(1440))
LEFT JOIN executions ON start_time <= tick AND coalesce(end_time, TIMESTAMP '9999-01-01') > tick
