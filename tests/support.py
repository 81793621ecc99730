"""Test helpers for building small input tables and comparing results."""

import json
import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from refreshops.files import Folder
from refreshops.plans.statements import statement
from refreshops.sources.schemas import SCHEMAS

# Force the query plans used on large data by disabling broadcast joins and partition coalescing.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def at(text: str) -> datetime:
    """Parse ``DD hh:mm[:ss[.ffffff]]`` as a timestamp in March 2026."""
    return datetime.fromisoformat(f"2026-03-{text}")


def make_arrow_table(table_name: str, records: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with an input table's schema, filling omitted columns with null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    return pa.Table.from_pylist(list(records), schema)


def make_input_df(
    spark: SparkSession, table_name: str, records: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame from records using an input table's schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, records), SCHEMAS[table_name]
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write the input tables as Parquet files and return the directory path.

    Omitted tables are written empty, except ``refresh_cutoff``, which is skipped.
    """
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS.keys() - {"refresh_cutoff"} | tables.keys():
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_feed_file(data_dir: Path, name: str, records: Iterable[Mapping]) -> str:
    """Add a Parquet file to a feed and return the data directory path."""
    feed_dir = data_dir / f"{name}.parquet"
    feed_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(name, records),
        feed_dir / f"{len(list(feed_dir.iterdir()))}.parquet",
    )
    return str(data_dir)


def listing_pages(workspaces: list[dict], items: list[dict]) -> list[dict]:
    """Build the tenant's admin API listings: one page of workspaces and one of items."""
    listings = enumerate([("admin_workspaces", workspaces), ("admin_items", items)])
    return [
        {"page_id": n, "endpoint": e, "body": json.dumps({"value": v})}
        for n, (e, v) in listings
    ]


def read_column_in_file_order(table: DataFrame, column: str) -> list:
    """Read a column directly from a table's Parquet files, in file path order."""
    files = sorted(unquote(urlparse(file).path) for file in table.inputFiles())
    return [
        value for file in files for value in pq.read_table(file)[column].to_pylist()
    ]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_nulls_first_key)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stop_before_commit(
    table: str, after: int = 0, then: Callable[[], None] = lambda: None, under: str = ""
) -> Iterator[None]:
    """Inject a failure between writing and committing ``table``, and expect the block to raise.

    The first ``after`` commits of the table succeed; ``then`` is called just before the failure.
    If ``under`` is set, only stores under that path are affected. An empty ``table`` matches any
    table.
    """
    original_create = Folder.create
    commit_counter = count()
    pending = threading.local()

    def create_or_fail(folder: Folder, name: str, content: bytes = b"") -> None:
        written_table, version_marker, _ = name.partition("/_versions/")
        if (
            version_marker
            and table in (written_table, "")
            and folder.path().startswith(under)
        ):
            pending.has_table = True
        elif name.startswith("_commits/") and vars(pending).pop("has_table", False):
            if next(commit_counter) >= after:
                then()
                raise RuntimeError("stopped for the test")
        original_create(folder, name, content)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "create", create_or_fail)
        with pytest.raises(Exception, match="stopped for the test"):
            yield


def count_scanned_rows(df: DataFrame, table: str) -> int:
    """Execute the query and return the number of rows read by its file scans of ``table``."""

    def sum_scanned_rows(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_scanned_rows(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_scanned_rows(node.plan())
        if (
            node_type == "FileSourceScanExec"
            and f"/{table}/" in node.relation().inputFiles()[0]
        ):
            return node.metrics().apply("numOutputRows").value()
        return sum(
            sum_scanned_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_scanned_rows(df._jdf.queryExecution().executedPlan())


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the query and return the total number of shuffle records written."""
    return _sum_shuffle_metric(df, "shuffleRecordsWritten")


def bytes_shuffled(df: DataFrame) -> int:
    """Execute the query and return the total uncompressed shuffle size in bytes."""
    return _sum_shuffle_metric(df, "dataSize")


def _sum_shuffle_metric(df: DataFrame, metric: str) -> int:
    def sum_metric(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_metric(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_metric(node.plan())
        child_sum = sum(
            sum_metric(node.children().apply(i)) for i in range(node.children().size())
        )
        if node_type == "ShuffleExchangeExec":
            return child_sum + node.metrics().apply(metric).value()
        return child_sum

    df.collect()
    return sum_metric(df._jdf.queryExecution().executedPlan())


def run_reference_sql(job_name: str, data_dir: str | Path) -> pa.Table:
    """Run a job's reference SQL in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(statement(job_name)))


def assert_matches_reference_sql(
    df: DataFrame, job_name: str, data_dir: str | Path
) -> None:
    """Assert that ``df`` has the same columns, types and rows as the job's reference SQL output."""
    actual = df.toArrow()
    expected = run_reference_sql(job_name, data_dir)
    assert _get_column_types(actual) == _get_column_types(expected)
    actual_rows = _row_multiset(actual)
    expected_rows = _row_multiset(expected)
    unexpected = actual_rows - expected_rows
    missing = expected_rows - actual_rows
    assert not unexpected and not missing, (
        f"{unexpected.total()} rows too many: {list(unexpected)[:3]}; "
        f"{missing.total()} missing: {list(missing)[:3]}"
    )


def _nulls_first_key(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row]


def _get_column_types(table: pa.Table) -> list[tuple]:
    return [
        (
            field.name,
            [field.type.value_type] if pa.types.is_list(field.type) else field.type,
        )
        for field in table.schema
    ]


def _row_multiset(table: pa.Table) -> Counter:
    return Counter(
        zip(*(map(_to_hashable, column.to_pylist()) for column in table.columns))
    )


def _to_hashable(value: object) -> object:
    if isinstance(value, float):
        return float(f"{value:.12g}")
    return tuple(value) if isinstance(value, list) else value
