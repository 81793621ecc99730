WITH entry AS {{listed_entries}},
workspace AS (
    SELECT id AS workspace_id, last(display_name ORDER BY page_id, place) AS workspace_name
    FROM entry WHERE endpoint = 'member_workspaces' GROUP BY id
)
SELECT id AS object_id, display_name, type, workspace_id, workspace_name,
       concat_ws(' - ', display_name, type, workspace_name) AS job_name
FROM entry JOIN workspace USING (workspace_id)
WHERE endpoint = 'member_items' AND type <> 'App'
