SELECT * EXCLUDE (configured) FROM {{catalog_coverage}} WHERE NOT configured
