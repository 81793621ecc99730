SELECT DISTINCT *, job_name IN (SELECT job_name FROM refresh_jobs) AS configured
FROM {{catalog_load}}
WHERE type IN ('Dataflow', 'DataPipeline', 'Notebook', 'SemanticModel')
  AND coalesce(display_name, '') NOT ILIKE '%staging%'
