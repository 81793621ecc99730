WITH cells AS (SELECT * FROM {{active_refreshes}} SEMI JOIN {{sharepoint_sites}} USING (job_name)),
grid AS (
    SELECT job_name, TIMESTAMP '2026-03-30 21:00:00' - to_minutes(unnest(range(1440))) AS axis_datetime
    FROM (SELECT DISTINCT job_name FROM cells)
)
SELECT job_name, list(coalesce(cells.active, 0) ORDER BY axis_datetime) AS active,
       count(cells.active) AS active_minutes
FROM grid LEFT JOIN cells USING (job_name, axis_datetime)
GROUP BY job_name
