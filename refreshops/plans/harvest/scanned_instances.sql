WITH listed AS (
    SELECT scan_id, false AS misconfigured, unnest(instances) AS one,
           generate_subscripts(instances, 1) AS place
    FROM scan_results
    UNION ALL
    SELECT scan_id, true, unnest(misconfigured_instances),
           generate_subscripts(misconfigured_instances, 1)
    FROM scan_results
)
SELECT scan_id, misconfigured, place, one.datasourceId AS datasource_id, one.datasourceType AS kind,
       try_cast(try_cast(one.connectionDetails AS JSON) AS MAP(VARCHAR, VARCHAR)) AS details
FROM listed
WHERE datasource_id <> ''
