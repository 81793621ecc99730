WITH decided AS (
    SELECT DISTINCT * FROM run_polls JOIN {{item_poll_decisions}} USING (poll_id, job_name)
),
phases AS (
    SELECT poll_id, 'latest_refresh_get' AS phase,
           try_cast(body AS JSON) ->> '$.statusCode' AS http_status,
           body AS api_response_json, error_message
    FROM decided
    UNION ALL
    SELECT poll_id, 'trigger_skipped', NULL, '{"skipped":true}',
           '{"reason":"trigger condition was false"}'
    FROM decided WHERE NOT should_trigger
)
SELECT poll_id, polled_at AS logged_at, pipeline_run_id, job_name, workspace_id, object_id,
       object_type, phase, item_status, http_status, api_response_json, phases.error_message
FROM decided JOIN phases USING (poll_id)
