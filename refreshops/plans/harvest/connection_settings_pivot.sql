SELECT datasource_id, max(details['server']) AS server, max(details['database']) AS database,
       max(details['url']) AS url, max(details['path']) AS path,
       len(list_distinct(flatten(list(map_keys(details))))) AS setting_keys
FROM {{scanned_instances}}
GROUP BY datasource_id
