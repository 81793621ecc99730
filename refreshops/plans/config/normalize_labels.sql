WITH stems AS (
    SELECT job_name, workspace_id,
           object_name.replace('%', ' pct ').replace('&', ' and ').replace('#', ' num ').lower()
               .regexp_replace('[^a-z0-9]+', '_', 'g').trim('_') AS stem
    FROM refresh_jobs
),
labels AS (
    SELECT job_name, workspace_id,
           CASE WHEN stem = '' THEN 'col' WHEN stem[1] <= '9' THEN 'c_' || stem ELSE stem END AS label
    FROM stems
)
SELECT *, concat_ws('_', label, nullif(
              row_number() OVER (PARTITION BY workspace_id, label ORDER BY job_name), 1)) AS unique_label
FROM labels
