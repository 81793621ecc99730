WITH item AS (
    SELECT * FROM {{catalog_entries}}
    QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY page_id DESC, place DESC) = 1
)
SELECT job.job_name, object_id,
       CASE WHEN item.page_id IS NULL THEN 'missing'
            WHEN item.workspace_id <> job.workspace_id THEN 'moved'
            WHEN item.job_name <> job.job_name THEN 'renamed' END AS drift,
       item.job_name AS catalog_name
FROM refresh_jobs job LEFT JOIN item USING (object_id)
WHERE deleted IS NULL AND drift IS NOT NULL
