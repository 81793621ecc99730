WITH ready AS {{ready_jobs}},
ranks AS (
    SELECT job_name, row_number() OVER (
               PARTITION BY datasource_connection ORDER BY attempt_count, priority, job_name) AS place
    FROM ready JOIN {{sharepoint_sites}} USING (job_name)
)
SELECT job_name, priority, attempt_count, max(place) AS worst_rank,
       coalesce(max(place), 0) <= 2 AS released
FROM ready LEFT JOIN ranks USING (job_name)
GROUP BY job_name, priority, attempt_count
