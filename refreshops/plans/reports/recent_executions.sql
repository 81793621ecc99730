SELECT row_number() OVER (
           ORDER BY start_time DESC NULLS LAST, job_name, execution_id, end_time NULLS FIRST,
                    result NULLS FIRST, error_message NULLS FIRST)::INTEGER AS position,
       execution_id, job_name, start_time, end_time, result,
       date_diff('second', start_time, end_time) AS duration_seconds, error_message
FROM executions
QUALIFY position <= 20
