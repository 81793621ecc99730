WITH RECURSIVE steps AS {{configured_steps}},
own AS (
    SELECT job_name, coalesce(quantile_disc(epoch_us(end_time) - epoch_us(start_time), 0.5)
                              FILTER (result = 'OK' AND end_time >= start_time), 0) AS own_micros
    FROM refresh_jobs LEFT JOIN executions USING (job_name)
    GROUP BY job_name
),
chains (origin, target, micros) AS (
    SELECT job_name, job_name, own_micros FROM own ANTI JOIN {{jobs_behind_cycles}} USING (job_name)
    UNION
    SELECT origin, above, micros + own_micros
    FROM chains JOIN steps ON below = target JOIN own ON job_name = above
),
finishes AS (SELECT origin, max(micros) AS finish_micros FROM chains GROUP BY origin),
slowest AS (
    SELECT below AS origin, first(above ORDER BY finish_micros DESC, above) AS critical_precedent
    FROM steps JOIN finishes ON origin = above
    GROUP BY below
)
SELECT job_name, own_micros, finish_micros, critical_precedent
FROM own LEFT JOIN finishes ON origin = job_name LEFT JOIN slowest USING (origin)
