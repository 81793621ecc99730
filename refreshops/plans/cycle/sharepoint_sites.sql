SELECT DISTINCT job_name, datasource_connection
FROM refresh_job_sources
WHERE job_name IS NOT NULL AND starts_with(lower(datasource_type), 'sharepoint')
