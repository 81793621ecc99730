SELECT logged_at::DATE AS log_date,
       nullif(if(phase LIKE '''%''', phase[2:-2], phase), 'null') AS phase,
       nullif(if(http_status LIKE '''%''', http_status[2:-2], http_status), 'null') AS http_status,
       try_cast(api_response_json AS JSON) ->> '$.error.code' AS error_code,
       count(*) AS calls, count(DISTINCT pipeline_run_id) AS visits, count(DISTINCT job_name) AS jobs
FROM refresh_attempt_log
GROUP BY 1, 2, 3, 4
