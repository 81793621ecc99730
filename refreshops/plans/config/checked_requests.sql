SELECT *, CASE
    WHEN action NOT IN ('save', 'delete', 'restore', 'trigger') THEN 'unknown_action'
    WHEN action = 'delete' AND active_marker IS NULL THEN 'missing_active_marker'
    WHEN job_name IS NULL THEN 'missing_job_name'
    WHEN action = 'save' AND workspace_id IS NULL THEN 'missing_workspace_id'
    WHEN action = 'save' AND workspace_name IS NULL THEN 'missing_workspace_name'
    WHEN action = 'save' AND object_type IS NULL THEN 'missing_object_type'
    WHEN action = 'save' AND object_id IS NULL THEN 'missing_object_id'
    WHEN action = 'save' AND object_name IS NULL THEN 'missing_object_name'
    WHEN modified_by IS NULL THEN 'missing_modified_by'
    WHEN action = 'save' AND number IS NULL THEN 'bad_priority'
    WHEN action = 'save' AND list_contains(precedents, job_name) THEN 'self_dependency'
    WHEN action = 'restore'
         AND strftime(try_strptime(deleted, '%Y-%m-%d'), '%Y-%m-%d') = deleted IS NOT TRUE
         THEN 'not_deleted'
    WHEN action = 'trigger' AND active_marker IS NULL THEN 'missing_active_marker'
END AS error
FROM {{trimmed_requests}}
WHERE action <> 'preview'
