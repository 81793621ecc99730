WITH item AS (
    SELECT * FROM {{catalog_entries}}
    QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY page_id DESC, place DESC) = 1
), taken AS (
    SELECT job_name FROM refresh_jobs UNION SELECT job_name FROM jobs
    UNION SELECT unnest([job_name, precedent_job_name]) FROM refresh_job_precedence
), outcome AS (
    SELECT job_name AS old_name, catalog_name AS new_name, object_id,
           count(*) OVER (PARTITION BY catalog_name) = 1
               AND catalog_name NOT IN (FROM taken) AS migrated
    FROM {{config_drift}} WHERE catalog_name <> job_name
), named AS (
    SELECT *, if(migrated, new_name, old_name) AS name FROM outcome
)
SELECT old_name, new_name, migrated,
       if(migrated, item.workspace_id, job.workspace_id) AS workspace_id,
       coalesce(if(migrated, item.workspace_name, NULL), job.workspace_name) AS workspace_name,
       coalesce(if(migrated, item.display_name, NULL), job.object_name) AS object_name,
       (SELECT count(*) FROM executions t WHERE t.job_name IN (old_name, name)) AS runs,
       (SELECT count(*) FROM refresh_job_sources t WHERE t.job_name IN (old_name, name)) AS sources,
       (SELECT count(*) FROM refresh_job_precedence t WHERE t.job_name = old_name) AS precedents,
       (SELECT count(*) FROM refresh_job_precedence WHERE precedent_job_name = old_name)
           AS dependants
FROM named JOIN item USING (object_id) JOIN refresh_jobs job ON job.job_name = old_name
