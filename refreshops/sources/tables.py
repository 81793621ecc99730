"""Locate input tables and read them with their declared schemas."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from refreshops.files import Folder
from refreshops.functions.times import default_cutoff_at
from refreshops.session import create_empty_df
from refreshops.sources import landed, run_log
from refreshops.sources.schemas import SCHEMAS
from refreshops.sources.store import TableStore

DataDir = str | Sequence[str]

# A location of the form ``database:NAME`` refers to a session catalog database, not a folder.
DATABASE_PREFIX = "database:"
FILE_FORMATS = ("parquet", "json")
# Calls that this library's jobs log for their own runs. They extend the feed and never shadow it.
OWN_CALLS = "own_calls"


class Tables:
    """Input tables resolved from one or more locations, using the first that contains each table.

    In a folder, a table is a file or subfolder ``NAME.parquet`` or ``NAME.json`` (JSON Lines), raw
    responses in ``NAME.replies`` (see ``landed``), or a table written by a job. To chain jobs, list
    the upstream job's output folder before the source data.
    """

    def __init__(self, spark: SparkSession, data_dir: DataDir):
        self._spark = spark
        self._places = _to_location_list(data_dir)

    def __getitem__(self, name: str) -> DataFrame:
        return select_declared_columns(self._required(name)[1], name)

    def get(self, name: str) -> DataFrame | None:
        """Return the table, or None if no location contains it."""
        df = self.stored(name)
        return None if df is None else select_declared_columns(df, name)

    def stored(self, name: str) -> DataFrame | None:
        """Like ``get``, but keep extra columns written by a job and allow undeclared tables."""
        return self._find(name)[1]

    def place_of(self, name: str) -> "Tables":
        """Return a ``Tables`` scoped to the location that this table is read from."""
        return Tables(self._spark, self._required(name)[0])

    def is_in(self, store: TableStore) -> bool:
        """Return whether the first location is the store's root folder."""
        location = self._places[0]
        return (
            not _is_database(location)
            and Folder(self._spark, location).uri() == store.folder.uri()
        )

    def runs_since(self, cutoff: datetime) -> DataFrame:
        """Read a pruned run log that includes all open runs and any starting or ending since ``cutoff``."""
        return select_declared_columns(
            run_log.since(self._required("executions")[1], cutoff), "executions"
        )

    def runs_on_days_of(self, df: DataFrame) -> DataFrame:
        """Read the run log, pruned to the ``start_time`` dates in ``df`` if it is partitioned."""
        stored_log = self._required("executions")[1]
        if run_log.is_partitioned(stored_log):
            stored_log = run_log.filter_by_start_dates(
                stored_log, run_log.collect_start_dates(df)
            )
        return select_declared_columns(stored_log, "executions")

    def calls(self, with_mixed: bool = False) -> DataFrame:
        """Union ``log_calls`` with the calls logged by this library's own jobs in any location."""
        own_calls = (
            Tables(self._spark, location).stored(OWN_CALLS) for location in self._places
        )
        feeds = [
            self["log_calls"],
            *(calls for calls in own_calls if calls is not None),
        ]
        if with_mixed:
            feeds.append(self["mixed_calls"])
        return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), feeds)

    def passed_over(self, name: str) -> DataFrame | None:
        """Return each skipped raw response's ``file`` and ``problem``, or None for other sources."""
        location = self._required(name)[0]
        responses_dir = f"{name}.replies"
        if _is_database(location) or not (
            folder := Folder(self._spark, location)
        ).exists(responses_dir):
            return None
        return landed.passed_over(self._spark, folder.path(responses_dir))

    def stream(self, name: str, max_files_per_trigger: int) -> DataFrame:
        """Read the file or folder ``NAME.parquet`` or ``NAME.json`` as a file stream."""
        reader = self._spark.readStream.option(
            "maxFilesPerTrigger", max_files_per_trigger
        )
        roots = (location for location in self._places if not _is_database(location))
        for root, file_format in product(roots, FILE_FORMATS):
            folder = Folder(self._spark, root)
            if folder.exists(f"{name}.{file_format}"):
                # The file source rejects a direct path to a single file but accepts it as a glob.
                pattern = folder.path(f"{{{name}.{file_format}}}")
                return reader.load(pattern, file_format, SCHEMAS[name], mode="FAILFAST")
        raise FileNotFoundError(f"no feed {name} in {self._places}")

    def stored_cutoff(self) -> datetime | None:
        """Return the override in ``refresh_cutoff``, or None if the table or value is missing."""
        cutoff_df = self.get("refresh_cutoff")
        return (
            None if cutoff_df is None else cutoff_df.agg(F.max("cutoff_utc")).first()[0]
        )

    def cutoff(self, as_of: datetime, override: datetime | None = None) -> datetime:
        """Return the current cycle's start: ``override``, else the stored cutoff, else the default."""
        return override or self.stored_cutoff() or default_cutoff_at(as_of)

    def _required(self, name: str) -> tuple[str, DataFrame]:
        location, df = self._find(name)
        if df is None:
            raise FileNotFoundError(f"no table {name} in {self._places}")
        return location, df

    def _find(self, name: str) -> tuple[str | None, DataFrame | None]:
        for location in self._places:
            read_table = (
                self._in_database if _is_database(location) else self._in_folder
            )
            if (
                df := read_table(location.removeprefix(DATABASE_PREFIX), name)
            ) is not None:
                return location, df
        return None, None

    def _in_folder(self, root: str, name: str) -> DataFrame | None:
        store = TableStore(self._spark, root)
        for file_format in FILE_FORMATS:
            if store.folder.exists(f"{name}.{file_format}"):
                path = store.folder.path(f"{name}.{file_format}")
                return self._spark.read.load(
                    path, file_format, SCHEMAS.get(name), mode="FAILFAST"
                )
        if name in landed.READERS and store.folder.exists(f"{name}.replies"):
            return landed.READERS[name](
                self._spark, store.folder.path(f"{name}.replies")
            )
        return store.read(name) if store.exists(name) else None

    def _in_database(self, database: str, name: str) -> DataFrame | None:
        table = f"{database}.{name}"
        return (
            self._spark.table(table) if self._spark.catalog.tableExists(table) else None
        )


def build_search_path(store: TableStore, data_dir: DataDir) -> list[str]:
    """Return the locations to search: earlier steps' output in ``store`` first, then the inputs."""
    input_locations = (
        location
        for location in _to_location_list(data_dir)
        if not Tables(store.spark, location).is_in(store)
    )
    return [store.folder.path(), *input_locations]


def select_declared_columns(df: DataFrame, name: str) -> DataFrame:
    """Conform ``df`` to an input table's declared schema, dropping any extra columns."""
    schema = StructType.fromDDL(SCHEMAS[name])
    return df if df.schema == schema else df.to(schema)


def create_empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Create an empty DataFrame with an input table's declared schema."""
    return create_empty_df(spark, StructType.fromDDL(SCHEMAS[name]))


def create_single_row_df(spark: SparkSession, **values: object) -> DataFrame:
    """Create a single row of literals, such as run metrics. Python integers are cast to bigint."""
    literals = {
        name: lit(value).cast("bigint") if type(value) is int else lit(value)
        for name, value in values.items()
    }
    return spark.range(1, numPartitions=1).withColumns(literals).select(*values)


def _to_location_list(data_dir: DataDir) -> list[str]:
    return list(
        map(str, data_dir if isinstance(data_dir, list | tuple) else [data_dir])
    )


def _is_database(location: str) -> bool:
    return location.startswith(DATABASE_PREFIX)
