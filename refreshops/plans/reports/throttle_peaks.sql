WITH runs AS (
    SELECT job_name, start_time, max(end_time) AS end_time
    FROM executions GROUP BY job_name, start_time HAVING max(end_time) > start_time
),
instants AS (
    SELECT datasource_connection, instant, count(*) FILTER (step = 1) AS started,
           sum(sum(step)) OVER in_order AS in_progress,
           epoch_us(lead(instant) OVER in_order) - epoch_us(instant) AS micros
    FROM (SELECT datasource_connection, unnest([start_time, end_time]) AS instant, unnest([1, -1]) AS step
          FROM runs JOIN {{sharepoint_sites}} USING (job_name))
    WHERE datasource_connection IS NOT NULL
    GROUP BY datasource_connection, instant
    WINDOW in_order AS (PARTITION BY datasource_connection ORDER BY instant)
)
SELECT datasource_connection, sum(started)::BIGINT AS runs, max(in_progress)::BIGINT AS peak,
       first(instant ORDER BY in_progress DESC, instant) AS peak_at,
       coalesce(sum(micros) FILTER (in_progress > 2), 0)::BIGINT AS micros_over_cap
FROM instants
GROUP BY datasource_connection
