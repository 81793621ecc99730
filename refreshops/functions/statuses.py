"""Status and type values of the refresh service and control tables, and mappings between them.

Refresh jobs end as ``OK`` or ``Error``. Self-logging flows end as ``Success`` or ``Failed``.
The two pairs are not interchangeable: by default only ``OK`` marks a job as complete.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, substring, when

from refreshops.functions import ColumnOrName, column

SUCCESS_RESULTS = ("OK", "Success")
FAILURE_RESULTS = ("Error", "Failed")

# The job_type of refresh jobs, and the value self-logging flows use for both type fields.
REFRESH_JOB_TYPE = "Platform"
FLOW_TYPE = "Pipeline"

# Maps each service status to the result recorded in the run log.
STATUS_TO_RESULT = {
    "Completed": "OK",
    "Failed": "Error",
    "Cancelled": "Error",
    "InProgress": "Ongoing",
    "NotStarted": "Ongoing",
    "Deduped": "Ongoing",
}

# Maps each item type to the run type that refreshes it.
ITEM_TYPE_TO_RUN_TYPE = {
    "Dataflow": "Refresh",
    "DataPipeline": "Pipeline",
    "CopyJob": "Execute",
    "SemanticModel": "DefaultJob",
    "Notebook": "RunNotebook",
}


def result_of(status: ColumnOrName) -> Column:
    """Map a service status to its run log result. Unknown statuses pass through unchanged."""
    return _map_values(column(status), STATUS_TO_RESULT)


def run_type_of(object_type: ColumnOrName) -> Column:
    """Map an item type to the run type that refreshes it. Unknown types pass through unchanged."""
    return _map_values(column(object_type), ITEM_TYPE_TO_RUN_TYPE)


def is_http_error(http_status: ColumnOrName) -> Column:
    """Return whether the HTTP status is 4xx or 5xx. A null status is not an error."""
    return coalesce(substring(http_status, 1, 1).isin("4", "5"), lit(False))


def _map_values(value: Column, mapping: Mapping[str, str]) -> Column:
    return coalesce(*(when(value == old, new) for old, new in mapping.items()), value)
