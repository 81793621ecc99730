WITH RECURSIVE active AS (SELECT job_name, priority FROM refresh_jobs WHERE deleted IS NULL),
claims (job_name, donor, urgency) AS (
    SELECT job_name, job_name, priority FROM active
    UNION
    SELECT precedent_job_name, donor, urgency
    FROM claims JOIN refresh_job_precedence USING (job_name)
    WHERE precedent_job_name IN (SELECT job_name FROM active)
)
SELECT job_name, priority, min(urgency) AS effective_priority,
       first(donor ORDER BY urgency, donor) FILTER (urgency < priority) AS inherited_from
FROM active JOIN claims USING (job_name)
GROUP BY job_name, priority
