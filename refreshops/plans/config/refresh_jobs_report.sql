SELECT * REPLACE (last_modified_on AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/Warsaw' AS last_modified_on)
FROM refresh_jobs
