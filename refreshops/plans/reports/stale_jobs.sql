WITH stuck AS (
    SELECT job_name, start_time FROM executions
    WHERE result = 'Ongoing' AND start_time < TIMESTAMP '2026-03-30 00:00:00'
    EXCEPT
    SELECT job_name, start_time FROM executions WHERE end_time IS NOT NULL
),
checked AS (
    SELECT job_name, workspace_name,
           (SELECT max(end_time) FROM executions run
            WHERE run.job_name = job.job_name AND result = 'OK'
              AND end_time <= TIMESTAMP '2026-03-30 12:00:00') AS last_ok_end,
           (SELECT count(*) FROM stuck WHERE stuck.job_name = job.job_name) AS stuck_runs
    FROM refresh_jobs job
    WHERE deleted IS NULL
)
SELECT job_name, workspace_name, last_ok_end,
       coalesce(last_ok_end < TIMESTAMP '2026-03-28 12:00:00', true) AS stale, stuck_runs
FROM checked
WHERE stale OR stuck_runs > 0
