WITH workspace AS (
    SELECT scan_id, unnest(workspaces) AS ws, generate_subscripts(workspaces, 1) AS ws_no
    FROM scan_results
),
artifact AS (
    SELECT scan_id, ws_no, ws.name AS ws_name, len(ws.datasets) AS models,
           unnest(items) AS item, generate_subscripts(items, 1) AS item_no
    FROM (SELECT *, list_concat(ws.datasets, ws.dataflows, ws."Dataflow") AS items FROM workspace)
),
used AS (
    SELECT *, unnest(uses) AS one_use, generate_subscripts(uses, 1) AS use_no
    FROM (SELECT *, list_concat(item.datasourceUsages, item.misconfiguredDatasourceUsages) AS uses
          FROM artifact)
)
SELECT scan_id, row_number() OVER (PARTITION BY scan_id ORDER BY ws_no, item_no, use_no) AS usage_no,
       coalesce(nullif(item.objectId, ''), item.id) AS object_id,
       if(item_no <= models, 'SemanticModel', 'Dataflow') AS object_type,
       concat_ws(' - ', item.name, object_type, ws_name) AS fallback_name,
       one_use.datasourceInstanceId AS datasource_id,
       use_no > coalesce(len(item.datasourceUsages), 0) AS misconfigured
FROM used
WHERE one_use IS NOT NULL AND object_id <> '' AND item.name <> ''
