SELECT type, workspace_id, id AS item_id, display_name,
       if(type = 'SemanticModel', description, NULL) AS description, fetched_at AS harvested_at
FROM {{listed_entries}}
WHERE endpoint = 'admin_items' AND id IS NOT NULL AND workspace_id IS NOT NULL
  AND type IN ('SemanticModel', 'Dataflow', 'DataPipeline')
QUALIFY row_number() OVER (PARTITION BY type, workspace_id, id ORDER BY page_id DESC, place DESC) = 1
