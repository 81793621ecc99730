SELECT page_id, place, id AS object_id, item.display_name, item.type, workspace_id,
       workspace.display_name AS workspace_name,
       concat_ws(' - ', item.display_name, item.type, workspace.display_name) AS job_name
FROM {{listed_entries}} item JOIN {{workspace_snapshot}} workspace USING (workspace_id)
WHERE endpoint = 'admin_items' AND item.type <> 'App'
