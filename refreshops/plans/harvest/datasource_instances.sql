WITH latest AS (
    SELECT *, '{' || array_to_string(
                  [to_json(key) || ': ' || coalesce(to_json(details[key])::VARCHAR, 'null')
                   FOR key IN list_sort(map_keys(details))], ', ') || '}' AS spelled
    FROM {{scanned_instances}}
    QUALIFY row_number() OVER (
        PARTITION BY scan_id, datasource_id ORDER BY misconfigured DESC, place DESC) = 1
)
SELECT scan_id, datasource_id,
       if(kind = 'Extension' AND details['extensionDataSourceKind'] <> '',
          details['extensionDataSourceKind'], kind) AS datasource_type,
       CASE WHEN kind = 'Extension' AND details['extensionDataSourcePath'] <> ''
                THEN details['extensionDataSourcePath']
            WHEN kind = 'Extension' THEN details['extensionDataSourceKind']
            WHEN details['url'] <> '' THEN details['url']
            WHEN details['sharePointSiteUrl'] <> '' THEN details['sharePointSiteUrl']
            WHEN details['path'] <> '' THEN details['path']
            WHEN details['server'] <> ''
                THEN concat_ws(';', details['server'], nullif(details['database'], ''))
            WHEN cardinality(details) > 0 THEN array_to_string(
                [CASE WHEN ord(c) < 127 THEN c
                      WHEN ord(c) < 65536 THEN printf('\u%04x', ord(c))
                      ELSE printf('\u%04x\u%04x', 55232 + ord(c) // 1024, 56320 + ord(c) % 1024) END
                 FOR c IN regexp_extract_all(spelled, '(?s).')], '')
       END AS datasource_connection,
       misconfigured
FROM latest
