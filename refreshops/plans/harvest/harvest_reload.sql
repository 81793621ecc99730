WITH earlier AS (
    SELECT job_name, count(*) AS sources, bool_or(datasource_type ILIKE 'sharepoint%') AS throttled
    FROM refresh_job_sources GROUP BY job_name
),
later AS (
    SELECT job_name, count(*) AS sources, bool_or(datasource_type ILIKE 'sharepoint%') AS throttled
    FROM {{job_sources_load}} GROUP BY job_name
)
SELECT job_name,
       coalesce(earlier.sources, 0) AS sources_before, coalesce(later.sources, 0) AS sources_after,
       earlier.throttled IS TRUE AS throttled_before, later.throttled IS TRUE AS throttled_after
FROM earlier FULL JOIN later USING (job_name)
WHERE job_name IS NOT NULL
