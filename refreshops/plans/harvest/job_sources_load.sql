WITH first_use AS (
    SELECT * FROM {{scan_usages}}
    QUALIFY row_number() OVER (PARTITION BY object_id, datasource_id ORDER BY scan_id, usage_no) = 1
)
SELECT coalesce(known_as, fallback_name) AS job_name, object_id, object_type, datasource_type,
       datasource_connection, datasource_id
FROM first_use
LEFT JOIN {{datasource_instances}} USING (scan_id, datasource_id)
LEFT JOIN (SELECT object_id, min(job_name) AS known_as FROM {{catalog_load}} GROUP BY object_id)
    USING (object_id)
