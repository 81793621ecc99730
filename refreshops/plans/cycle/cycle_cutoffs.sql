SELECT call_id, called_at AS valid_from,
       lead(called_at) OVER (ORDER BY called_at, call_id) AS valid_to,
       action = 'set_cutoff' AND cutoff_utc IS NOT NULL AS overridden,
       if(overridden, cutoff_utc, called_at::DATE - INTERVAL 2 HOUR) AS cutoff_utc
FROM (SELECT DISTINCT * FROM log_calls WHERE action IN ('set_cutoff', 'clear_cutoff'))
