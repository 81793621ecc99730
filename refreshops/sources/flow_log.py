"""Log a job's own run using the same logging calls as the tenant's flows."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql.functions import lit, xxhash64

from refreshops.functions.times import timestamp_ntz_lit
from refreshops.sources.store import TableStore
from refreshops.sources.tables import (
    OWN_CALLS,
    select_declared_columns,
    create_single_row_df,
)


@contextmanager
def logged_run(store: TableStore, job_name: str) -> Iterator[str]:
    """Append a start call to ``own_calls`` on entry, and a success or failure call on exit.

    Yields the run ID. ``log_executions`` and ``log_jobs`` apply the calls to the control tables.
    """
    execution_id = str(uuid4())

    def append_call(action: str, **extra_columns: str) -> None:
        call_df = create_single_row_df(
            store.spark,
            call_id=xxhash64(lit(f"{execution_id} {action}")),
            called_at=timestamp_ntz_lit(datetime.now(timezone.utc)),
            action=action,
            execution_id=execution_id,
            job_name=job_name,
            **extra_columns,
        )
        store.append(OWN_CALLS, select_declared_columns(call_df, "log_calls"))

    append_call("start")
    try:
        yield execution_id
    except Exception as error:
        append_call("failure", error_message=str(error))
        raise
    append_call("success")
