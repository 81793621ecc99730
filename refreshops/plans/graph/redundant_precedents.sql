WITH RECURSIVE looped AS {{dependency_cycles}},
edges AS (
    SELECT edge.* FROM refresh_job_precedence edge
    LEFT JOIN looped one ON one.job_name = edge.job_name
    LEFT JOIN looped other ON other.job_name = edge.precedent_job_name
    WHERE (one.cycle_id = other.cycle_id) IS NOT TRUE
),
ways (origin, target, steps) AS (
    SELECT job_name, precedent_job_name, 1 FROM edges
    UNION
    SELECT origin, precedent_job_name, steps + 1 FROM ways JOIN edges ON job_name = target
)
SELECT job_name, precedent_job_name, min(steps) AS detour_length
FROM edges JOIN ways ON origin = job_name AND target = precedent_job_name AND steps > 1
GROUP BY ALL
