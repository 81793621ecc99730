"""Declared schemas for all input tables. All timestamps are ``timestamp_ntz`` values in UTC."""

_USAGES_SCHEMA = "array<struct<datasourceInstanceId:string>>"
_ARTIFACTS_SCHEMA = f"""array<struct<objectId:string, id:string, name:string,
    datasourceUsages:{_USAGES_SCHEMA}, misconfiguredDatasourceUsages:{_USAGES_SCHEMA}>>"""

SCANNED_WORKSPACES_SCHEMA = f"""array<struct<id:string, name:string,
    datasets:{_ARTIFACTS_SCHEMA}, dataflows:{_ARTIFACTS_SCHEMA}, Dataflow:{_ARTIFACTS_SCHEMA}>>"""
SCANNED_INSTANCES_SCHEMA = """array<struct<
    datasourceId:string, datasourceType:string, connectionDetails:string>>"""

# Calls, polls and requests applied to a working copy. The first three columns identify an entry.
RECEIPTS_SCHEMA = """feed string, entry_id bigint, logged_at timestamp_ntz, action string, job_name string,
    execution_id string, start_time timestamp_ntz, error_message string"""

SCHEMAS = {
    # The run log. A run is identified by job_name and start_time, and may have several rows.
    "executions": """
        execution_id string, job_name string, start_time timestamp_ntz, end_time timestamp_ntz,
        result string, error_message string, created_at timestamp_ntz, object_type string,
        job_type string""",
    # The most recently written state for each job_name.
    "jobs": """
        job_name string, execution_id string, start_time timestamp_ntz, end_time timestamp_ntz,
        result string, error_message string, created_at timestamp_ntz, job_type string,
        object_type string""",
    # Configured jobs, keyed by job_name. Lower priority values run first; deleted is null if active.
    "refresh_jobs": """
        job_name string, workspace_id string, workspace_name string, object_type string,
        object_id string, object_name string, priority int, deleted date,
        last_modified_by string, last_modified_on timestamp_ntz""",
    # job_name depends on precedent_job_name. Neither needs to be a configured job.
    "refresh_job_precedence": "job_name string, precedent_job_name string",
    # The data sources that each job reads.
    "refresh_job_sources": """
        job_name string, object_id string, object_type string, datasource_type string,
        datasource_connection string, datasource_id string""",
    # One row per call to the refresh service, keyed by attempt_log_id.
    "refresh_attempt_log": """
        attempt_log_id bigint, logged_at timestamp_ntz, pipeline_run_id string, job_name string,
        workspace_id string, object_id string, object_type string, phase string,
        item_status string, http_status string, api_response_json string, error_message string""",
    # The cycle cutoff override: at most one row. The table itself is optional.
    "refresh_cutoff": "cutoff_utc timestamp_ntz",
    # Pages of the tenant's workspace and item listings, keyed by page_id in fetch order.
    "listing_pages": """
        page_id bigint, endpoint string, workspace_id string, fetched_at timestamp_ntz,
        body string""",
    # Data source scanner responses, keyed by scan_id in scan order.
    "scan_results": f"""
        scan_id bigint, scanned_at timestamp_ntz, workspaces {SCANNED_WORKSPACES_SCHEMA},
        instances {SCANNED_INSTANCES_SCHEMA}, misconfigured_instances {SCANNED_INSTANCES_SCHEMA}""",
    # Poll responses for a job's runs. Rows with the same poll_id are duplicates.
    "run_polls": """
        poll_id bigint, polled_at timestamp_ntz, kind string, execution_id string,
        pipeline_run_id string, job_name string, workspace_id string, object_id string,
        object_type string, body string""",
    # Calls that write to the run log or the cutoff. Rows with the same call_id are duplicates.
    "log_calls": """
        call_id bigint, called_at timestamp_ntz, action string, execution_id string,
        job_name string, start_time timestamp_ntz, end_time timestamp_ntz, result string,
        error_message string, job_type string, object_type string, cutoff_utc timestamp_ntz""",
    # A second call feed with its own ID sequence, for runs that are both self-logged and polled.
    "mixed_calls": """
        call_id bigint, called_at timestamp_ntz, action string, execution_id string,
        job_name string, start_time timestamp_ntz, end_time timestamp_ntz, result string,
        error_message string, job_type string, object_type string""",
    # User requests from the configuration UI. Rows with the same request_id are duplicates.
    "config_requests": """
        request_id bigint, requested_at timestamp_ntz, action string, job_name string,
        workspace_id string, workspace_name string, object_type string, object_id string,
        object_name string, priority string, precedent_job_names string, modified_by string,
        active_marker string, deleted string, mode string""",
    # Sales staged for loading into the warehouse. There is no primary key.
    "sales_staging": "sale_date timestamp_ntz, amount decimal(18,4), created_at timestamp_ntz",
}
