SELECT id AS workspace_id, display_name, type, state, fetched_at AS harvested_at
FROM {{listed_entries}}
WHERE endpoint = 'admin_workspaces' AND id IS NOT NULL AND type IS DISTINCT FROM 'Personal'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY page_id DESC, place DESC) = 1
