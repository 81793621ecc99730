SELECT request_id, action, job_name, error IS NULL AS accepted, error FROM {{checked_requests}}
