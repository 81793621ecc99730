WITH page AS (SELECT *, if(json_valid(body), body, NULL)::JSON AS doc FROM listing_pages),
lists AS (
    SELECT *, coalesce(
               CASE endpoint WHEN 'admin_workspaces' THEN from_json(doc -> '$.workspaces', '["JSON"]')
                             WHEN 'admin_items' THEN from_json(doc -> '$.itemEntities', '["JSON"]') END,
               from_json(doc -> '$.value', '["JSON"]')) AS entries
    FROM page
)
SELECT page_id, place, endpoint, fetched_at, entry ->> '$.id' AS id, entry ->> '$.type' AS type,
       entry ->> '$.state' AS state, entry ->> '$.description' AS description,
       if(endpoint LIKE 'admin%', entry ->> '$.workspaceId', workspace_id) AS workspace_id,
       if(endpoint LIKE 'admin%' AND (entry ->> '$.name') <> '',
          entry ->> '$.name', entry ->> '$.displayName') AS display_name
FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place FROM lists)
