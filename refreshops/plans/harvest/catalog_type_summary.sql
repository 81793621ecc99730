SELECT type, count(*) AS item_count, count(DISTINCT workspace_id) AS workspace_count
FROM {{catalog_load}}
GROUP BY type
