SELECT object_id, min(job_name) AS job_name, min(workspace_id) AS workspace_id,
       count(*) FILTER (listed) AS catalog_rows, count(*) FILTER (NOT listed) AS source_rows,
       list_sort(list_distinct(list(datasource_type))) AS datasource_types,
       list_sort(list_distinct(list(datasource_connection))) AS datasource_connections
FROM (
    SELECT *, true AS listed FROM {{catalog_load}}
    UNION ALL BY NAME
    SELECT *, false AS listed FROM {{job_sources_load}}
)
GROUP BY object_id
