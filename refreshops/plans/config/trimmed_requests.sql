WITH sent AS (
    SELECT DISTINCT *, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$' AS padding FROM config_requests
),
trimmed AS (
    SELECT request_id, requested_at, action, mode,
           nullif(regexp_replace(COLUMNS(* EXCLUDE (request_id, requested_at, action, mode, padding)),
                                 padding, '', 'g'), '') AS '\0',
           [regexp_replace(piece, padding, '', 'g')
            FOR piece IN string_split(precedent_job_names, '|')] AS pieces
    FROM sent
)
SELECT *, coalesce(list_distinct([piece FOR piece IN pieces IF piece <> '']), []) AS precedents,
       if(regexp_full_match(priority, '[+-]?[0-9]+'), try_cast(priority AS INTEGER), NULL) AS number
FROM trimmed
