WITH known AS (
    SELECT *, unnest(range(13))::INTEGER AS wave, TIMESTAMP '2026-03-30 22:00:00' AS began
    FROM log_calls
    WHERE action = 'register' AND execution_id IS NOT NULL AND job_name IS NOT NULL
      AND start_time IS NOT NULL
),
runs AS (
    SELECT * FROM known WHERE called_at <= began + to_hours(wave)
    QUALIFY row_number() OVER (
        PARTITION BY wave, job_name, start_time ORDER BY called_at DESC, call_id DESC) = 1
),
done AS (SELECT wave, job_name FROM runs WHERE result = 'OK' AND end_time >= began),
attempts AS (
    SELECT wave, job_name, count(*) AS failures
    FROM runs WHERE result = 'Error' AND start_time >= began GROUP BY ALL
),
unfinished AS (
    SELECT *, count(*) OVER (PARTITION BY wave) AS pending
    FROM (SELECT unnest(range(13))::INTEGER AS wave, job_name, priority FROM refresh_jobs)
    ANTI JOIN done USING (wave, job_name)
),
waiting AS (
    SELECT job.wave, job.job_name
    FROM unfinished job JOIN refresh_job_precedence USING (job_name)
    ANTI JOIN done ON done.wave = job.wave AND done.job_name = precedent_job_name
),
ready AS (
    SELECT wave, job_name, priority, coalesce(failures, 0) AS attempt_count, pending,
           job_name IN (SELECT job_name FROM {{sharepoint_sites}}) AS throttled
    FROM unfinished LEFT JOIN attempts USING (wave, job_name) ANTI JOIN waiting USING (wave, job_name)
    WHERE wave < (SELECT min(range) FROM range(14) WHERE range NOT IN (SELECT wave FROM unfinished))
)
SELECT * EXCLUDE (throttled) FROM ready
QUALIFY NOT throttled
     OR row_number() OVER (PARTITION BY wave, throttled ORDER BY attempt_count, priority, job_name) <= 2
