WITH page AS (
    SELECT *, if(json_valid(body), body, NULL)::JSON AS doc,
           CASE endpoint WHEN 'admin_workspaces' THEN '$.workspaces'
                         WHEN 'admin_items' THEN '$.itemEntities' ELSE '$.value' END AS own_key
    FROM listing_pages
    WHERE endpoint IN ('admin_workspaces', 'admin_items', 'member_workspaces', 'member_items')
)
SELECT page_id, endpoint, workspace_id,
       CASE WHEN json_type(doc, own_key) = 'ARRAY' THEN json_array_length(doc, own_key)
            WHEN json_type(doc, '$.value') = 'ARRAY' THEN json_array_length(doc, '$.value')
       END::INTEGER AS entries,
       CASE WHEN entries IS NOT NULL THEN NULL WHEN coalesce(body, '') = '' THEN 'empty'
            WHEN json_type(doc) = 'OBJECT' THEN 'no_list' ELSE 'malformed' END AS problem
FROM page
