SELECT * FROM {{checked_requests}}
WHERE action = 'save' AND error IS NULL
QUALIFY row_number() OVER (PARTITION BY job_name ORDER BY requested_at DESC, request_id DESC) = 1
