SELECT error_message, count(*) AS estimated_count, (sum(count(*)) OVER ())::BIGINT AS total_failures
FROM executions
WHERE result IN ('Error', 'Failed') AND error_message <> ''
GROUP BY error_message
QUALIFY 100 * estimated_count >= total_failures
