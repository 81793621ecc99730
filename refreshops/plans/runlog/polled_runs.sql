-- One row per poll and run in its reply; a poll with an empty list gives one row without a place.
WITH poll AS (SELECT DISTINCT *, if(json_valid(body), body, NULL) AS doc FROM run_polls),
lists AS (
    SELECT *, object_type = 'SemanticModel' AS is_model,
           if(kind = 'on_demand' AND NOT is_model, [doc::JSON],
              from_json(doc -> '$.value', '["JSON"]')) AS runs
    FROM poll
),
fields AS (
    SELECT *, run ->> if(is_model, '$.requestId', '$.id') AS run_id,
           run ->> '$.jobType' AS run_type, run ->> '$.status' AS item_status,
           run ->> if(is_model, '$.serviceExceptionJson', '$.failureReason.message') AS error_message,
           [try_cast(regexp_extract(
                run ->> (field || if(is_model, '', 'Utc')),
                '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d{1,7})?)Z?$', 1)[:26] AS TIMESTAMP)
            FOR field IN ['$.startTime', '$.endTime']] AS times
    FROM (SELECT *, unnest(if(len(runs) = 0, [NULL], runs)) AS run,
                 generate_subscripts(runs, 1) AS place
          FROM lists)
)
SELECT * EXCLUDE (runs, run, times), times[1] AS start_time, times[2] AS end_time,
       CASE WHEN item_status = 'Completed' THEN 'OK'
            WHEN item_status IN ('Failed', 'Cancelled') THEN 'Error'
            WHEN item_status IN ('InProgress', 'NotStarted', 'Deduped') THEN 'Ongoing'
            ELSE item_status END AS result,
       CASE WHEN is_model THEN true WHEN item_status = 'Cancelled' THEN false
            WHEN object_type = 'Dataflow' THEN run_type IS NOT DISTINCT FROM 'Refresh'
            ELSE true END AND place IS NOT NULL AS eligible
FROM fields
