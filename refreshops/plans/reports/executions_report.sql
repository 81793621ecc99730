WITH shifted AS (
    SELECT execution_id, job_name,
           COLUMNS(['start_time', 'end_time', 'created_at']) AT TIME ZONE 'UTC' AT TIME ZONE 'Asia/Tokyo',
           result, error_message
    FROM executions
)
SELECT shifted.* EXCLUDE (result, error_message), start_time::DATE AS start_date,
       strftime(start_time, '%H:00:00') AS start_hour, object_type,
       if(job_name IN (SELECT job_name FROM {{sharepoint_sites}}), 'Sharepoint', 'Other') AS datasource,
       result, error_message
FROM shifted LEFT JOIN (SELECT job_name, object_type FROM jobs) USING (job_name)
