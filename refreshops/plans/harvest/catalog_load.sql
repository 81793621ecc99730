SELECT * EXCLUDE (page_id, place) FROM {{catalog_entries}}
