"""Update control tables idempotently, so jobs can be chained through one folder and rerun safely.

A working copy is an input table with one batch applied. Its companion ``NAME_receipts`` table
records the feed entries already applied, and both are updated in the same commit. Entries with a
receipt in the table's source location are skipped, so a job can safely read its own output.
"""

from collections.abc import Callable, Sequence
from functools import cache, partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.types import StructType

from refreshops.operators.joins import deduplicate_rows, skew_join
from refreshops.sources import run_log
from refreshops.sources.schemas import RECEIPTS_SCHEMA
from refreshops.sources.store import TableChange, TableStore, append_or_upsert
from refreshops.sources.tables import DataDir, Tables, select_declared_columns

TableTransform = Callable[[DataFrame], DataFrame]

_ENTRY_COLUMNS = ("feed", "entry_id", "logged_at")


class WorkingCopies:
    """A job's input ``tables``, its output ``store``, and the changes staged for the next commit."""

    def __init__(self, spark: SparkSession, data_dir: DataDir, out_dir: str | None):
        self.tables = Tables(spark, data_dir)
        self.store = TableStore(spark, out_dir)
        self._changes: dict[str, DataFrame | TableChange] = {}

    def take(
        self, table_names: Sequence[str], entries: DataFrame, receipt: Column
    ) -> dict[str, DataFrame]:
        """Return the unapplied entries by table, and stage a ``receipt`` struct for each entry.

        Tables with none of the entries applied share the same receipts, which are computed once.
        """
        get_id_range_filter = cache(partial(_build_id_range_filter, entries, receipt))
        get_receipts = cache(partial(_build_distinct_receipts, receipt=receipt))
        pending_entries = {}
        for name in table_names:
            source = self.tables.place_of(name)
            pending_entries[name] = entries
            if (existing_receipts := source.stored(_receipts(name))) is not None:
                pending_entries[name] = _exclude_applied_entries(
                    entries, receipt, existing_receipts.filter(get_id_range_filter())
                )
            self.extend(_receipts(name), get_receipts(pending_entries[name]), source)
        return pending_entries

    def update(self, name: str, transform: TableTransform) -> None:
        """Stage an overwrite of a control table with the result of applying ``transform`` to it."""
        self._set(name, transform(self.tables[name]))

    def update_log(
        self,
        transform: Callable[..., DataFrame],
        get_affected_rows: TableTransform | None = None,
        sparse: bool = False,
    ) -> None:
        """Stage an update to ``executions``, rewriting only affected days of this store's own copy.

        Given the log, ``get_affected_rows`` must return a ``start_time`` for every day that
        ``transform`` changes. A ``sparse`` transform first scans the log through its ``watch``
        callback to select a subset of rows. It shuffles only that subset and passes it through its
        ``gather`` callback. If the first scan shows that the log is clustered by day, the remaining
        rows are written without a shuffle.
        """
        source = self.tables.place_of("executions")
        stored_log = source.stored("executions")
        days = None
        if (
            get_affected_rows
            and source.is_in(self.store)
            and run_log.is_partitioned(stored_log)
        ):
            days = run_log.collect_start_dates(
                get_affected_rows(select_declared_columns(stored_log, "executions"))
            )
            stored_log = run_log.filter_by_start_dates(stored_log, days)
        executions = select_declared_columns(stored_log, "executions")
        change = (
            _build_sparse_change(executions, transform, days)
            if sparse
            else run_log.writing(transform(executions), days)
        )
        self._set("executions", change)

    def extend(
        self, name: str, rows: DataFrame, source: Tables, key: Sequence[str] = ()
    ) -> None:
        """Stage an append or upsert on top of the table's existing rows in ``source``, if any."""
        if source.is_in(self.store):
            self._changes[name] = append_or_upsert(rows, key)
            return
        if (existing_rows := source.stored(name)) is not None:
            retained_rows = (
                skew_join(existing_rows, rows, key, "left_anti")
                if key
                else existing_rows
            )
            rows = rows.unionByName(retained_rows)
        self._changes[name] = TableChange(rows, key=key)

    def commit(self, **extra_changes: DataFrame | TableChange) -> TableStore:
        """Write the staged changes and ``extra_changes``, and commit them atomically."""
        changes, self._changes = self._changes, {}
        self.store.commit(**changes, **extra_changes)
        return self.store

    def _set(self, name: str, change: DataFrame | TableChange) -> None:
        """Stage a change, carrying over the source's receipts and dropping the replaced copy's."""
        self._changes[name] = change
        source = self.tables.place_of(name)
        receipts_table = _receipts(name)
        if receipts_table in self._changes or source.is_in(self.store):
            return
        if (existing_receipts := source.stored(receipts_table)) is not None:
            self._changes[receipts_table] = existing_receipts
        elif self.store.exists(receipts_table):
            self._changes[receipts_table] = self.store.read(receipts_table).limit(0)


def _build_sparse_change(
    executions: DataFrame, transform: Callable[..., DataFrame], days: set[str] | None
) -> TableChange:
    """Rebalance only the changed rows if the log is clustered by day, otherwise the whole log."""
    layout = Observation()

    def rebalance_changes(changed_rows: DataFrame) -> DataFrame:
        return (
            run_log.rebalance_by_day(changed_rows)
            if run_log.is_clustered_by_day(layout)
            else changed_rows
        )

    updated = transform(
        executions,
        watch=partial(run_log.watched, layout=layout),
        gather=rebalance_changes,
    )
    build_change = (
        run_log.writing_in_place
        if run_log.is_clustered_by_day(layout)
        else run_log.writing
    )
    return build_change(updated, days)


def _build_distinct_receipts(entries: DataFrame, receipt: Column) -> DataFrame:
    receipts = entries.select(inline(array(receipt))).to(
        StructType.fromDDL(RECEIPTS_SCHEMA)
    )
    return deduplicate_rows(receipts, ["feed", "entry_id"])


def _build_id_range_filter(entries: DataFrame, receipt: Column) -> Column:
    """Build a predicate matching receipts within the entries' ID range for each feed."""
    # IDs increase over time, so a range filter lets the scan skip receipts from old batches.
    id_bounds = F.min(receipt["entry_id"]), F.max(receipt["entry_id"])
    in_range = lit(False)
    for feed, min_id, max_id in (
        entries.groupBy(receipt["feed"]).agg(*id_bounds).collect()
    ):
        in_range |= (col("feed") == feed) & col("entry_id").between(min_id, max_id)
    return in_range


def _exclude_applied_entries(
    entries: DataFrame, receipt: Column, receipts: DataFrame
) -> DataFrame:
    """Return entries with no matching receipt, skipping the anti-join if there are no receipts."""
    applied_keys = receipts.select(struct(*_ENTRY_COLUMNS).alias("held"))
    if applied_keys.isEmpty():
        return entries
    entry_key = struct(*(receipt[field].alias(field) for field in _ENTRY_COLUMNS))
    return entries.join(applied_keys, entry_key == col("held"), "left_anti")


def _receipts(name: str) -> str:
    return f"{name}_receipts"
