"""Versioned Parquet output tables with atomic multi-table commits.

Spark's overwrite mode deletes a table before writing the new data, so a failure in between loses
the table. Here each write goes to a new folder, and one marker commits all affected tables::

    jobs/_write=00000003-9f2c/       data files from one write
    jobs/_versions/00000003.json     manifest of the resulting version: schema, key and folders
    _commits/c41f                    commit marker referenced by that manifest

Reads use the latest version that has a commit marker. Each table supports one writer at a time.
Data folders are immutable, so writes do not affect readers; ``unused`` lists the folders that can
be expired.
"""

import json
from bisect import bisect_left
from collections import ChainMap, defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, rank
from pyspark.sql.types import StructType

from refreshops.files import Folder
from refreshops.operators.joins import skew_join
from refreshops.session import create_empty_df, get_checkpoint_dir, run_concurrently

# When an upserted table reaches this many folders, the newer ones are compacted.
MAX_PARTS = 16
# In a keyed table, a row with this column set to true marks its key as deleted.
TOMBSTONE_COLUMN = "_gone"

_WRITE_COLUMN = "_write"


class TableChange(NamedTuple):
    """Rows to write, with a ``keeps`` predicate for the existing folders to retain (default: none).

    In a table with a ``key``, new rows supersede earlier rows with the same key.
    """

    rows: DataFrame
    keeps: Callable[[str], bool] | None = None
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()


def append_or_upsert(rows: DataFrame, key: Sequence[str] = ()) -> TableChange:
    """Build a change that appends rows to a table, or upserts them if ``key`` is given."""
    return TableChange(rows, lambda _: True, key)


class _TableVersion(NamedTuple):
    schema: dict
    key: list[str]
    partition_by: list[str]
    parts: list[str]

    @property
    def kind(self) -> tuple:
        columns = sorted(
            field.simpleString() for field in StructType.fromJson(self.schema)
        )
        return columns, self.key, self.partition_by


class TableStore:
    """Tables stored under ``root``, which defaults to a new folder in the cluster's shared storage."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.folder = Folder(
            spark, root or f"{get_checkpoint_dir(spark)}/output-{uuid4().hex}"
        )

    def exists(self, name: str) -> bool:
        """Return whether the table has a committed version."""
        return self._current(name) is not None

    def read(self, name: str, among: DataFrame | None = None) -> DataFrame:
        """Read the table's current snapshot, optionally filtered to rows that match ``among``.

        For a keyed table, ``among`` must consist of key columns; only matching rows are merged.
        """
        return self._merged(name, self._required(name), among, with_gone=False)

    def commit(self, **changes: DataFrame | TableChange) -> None:
        """Write tables concurrently and commit atomically. A bare DataFrame overwrites its table.

        A DataFrame shared by several unpartitioned tables is computed only once.
        """
        self._commit(self._write_all(changes))

    def commit_in_turn(
        self, column: str, values: Iterable[int], **changes: TableChange
    ) -> None:
        """Write the changes once, partitioned by ``column``, then commit one value at a time."""
        partitioned_changes = {
            name: change._replace(partition_by=[column])
            for name, change in changes.items()
        }
        versions = self._write_all(partitioned_changes)
        suffixes = [f"/{column}={value}" for value in values]
        for index in range(len(suffixes)):
            pending_suffixes, versions_to_commit = tuple(suffixes[index + 1 :]), {}
            for name, version in versions.items():
                parts = [
                    part
                    for part in version.parts
                    if not part.endswith(pending_suffixes)
                ]
                versions_to_commit[name] = version._replace(parts=parts)
            self._commit(versions_to_commit)

    def replace(
        self, name: str, rows: DataFrame, *, unless_empty: bool = False
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return the table.

        With ``unless_empty``, an existing table is left unchanged if ``rows`` is empty.
        """
        version = self._write(name, TableChange(rows))
        written_rows = self._merged(name, version)
        if unless_empty and self.exists(name) and written_rows.isEmpty():
            return self.read(name)
        self._commit({name: version})
        return written_rows

    def append(self, name: str, rows: DataFrame, key: Sequence[str] = ()) -> DataFrame:
        """Append ``rows`` to the table and return them as read back from storage."""
        version = self._write(name, append_or_upsert(rows, key))
        self._commit({name: version})
        return self._merged(name, version._replace(parts=version.parts[-1:]))

    def upsert(self, name: str, changes: DataFrame, key: Sequence[str]) -> DataFrame:
        """Upsert ``changes``, replacing all rows with matching keys, and return the stored changes.

        Only the changes are written. At ``MAX_PARTS`` folders, the newest are compacted, stopping
        at a folder larger than all newer ones combined. The bulk of a table is therefore rewritten
        only when the table doubles in size.
        """
        written_rows = self.append(name, changes, key)
        version = self._required(name)
        if len(version.parts) >= MAX_PARTS:
            sizes = [self.folder.size(name, part) for part in version.parts]
            start_index = len(sizes) - 2
            while start_index and sizes[start_index - 1] <= sum(sizes[start_index:]):
                start_index -= 1
            compacted = self._merged(
                name, version._replace(parts=version.parts[start_index:])
            )
            self.commit(
                **{
                    name: TableChange(
                        compacted, version.parts[:start_index].__contains__, key
                    )
                }
            )
        return written_rows

    def location(self, name: str) -> str:
        """Return the URI of an unkeyed, unpartitioned table stored in a single Parquet folder."""
        version = self._required(name)
        if version.key or version.partition_by or len(version.parts) > 1:
            raise ValueError(f"{name} is not held in a single plain folder")
        return self.folder.uri(name, *version.parts)

    def unused(self, name: str) -> list[str]:
        """List data folders not referenced by the current version. Do not call during a write."""
        referenced = {part.partition("/")[0] for part in self._required(name).parts}
        data_folders = (
            child
            for child in self.folder.children(name)
            if child.startswith(_WRITE_COLUMN)
        )
        return [
            self.folder.path(name, child)
            for child in data_folders
            if child not in referenced
        ]

    def _write_all(
        self, changes: Mapping[str, DataFrame | TableChange]
    ) -> dict[str, _TableVersion]:
        changes_by_df: dict[DataFrame, dict[str, TableChange]] = defaultdict(dict)
        for name, df_or_change in changes.items():
            change = (
                df_or_change
                if isinstance(df_or_change, TableChange)
                else TableChange(df_or_change)
            )
            changes_by_df[change.rows][name] = change
        writes = (partial(self._write_alike, group) for group in changes_by_df.values())
        versions = ChainMap(*run_concurrently(self.spark, *writes))
        return {name: versions[name] for name in changes}

    def _write_alike(
        self, changes: Mapping[str, TableChange]
    ) -> dict[str, _TableVersion]:
        """Write changes that share a DataFrame. Later writes reuse the first unpartitioned output."""
        versions, written_rows = {}, None
        for name, change in changes.items():
            rows = change.rows if written_rows is None else written_rows
            versions[name] = version = self._write(name, change._replace(rows=rows))
            if written_rows is None and len(changes) > 1 and not change.partition_by:
                written_rows = self._merged(
                    name, version._replace(parts=version.parts[-1:])
                )
        return versions

    def _write(self, name: str, change: TableChange) -> _TableVersion:
        schema = change.rows.schema.jsonValue()
        version = _TableVersion(
            schema, list(change.key), list(change.partition_by), parts=[]
        )
        if change.keeps and (previous_version := self._current(name)):
            if previous_version.kind != version.kind:
                raise ValueError(f"{self.folder.path(name)} is a table of another kind")
            version.parts.extend(filter(change.keeps, previous_version.parts))
        part = f"{_WRITE_COLUMN}={self._version_count(name):08d}-{uuid4().hex[:12]}"
        change.rows.write.parquet(
            self.folder.path(name, part), partitionBy=version.partition_by
        )
        if not version.partition_by:
            return version._replace(parts=[*version.parts, part])
        children = self.folder.children(name, part)
        partitions = (f"{part}/{child}" for child in children if "=" in child)
        return version._replace(parts=[*version.parts, *partitions])

    def _commit(self, versions: Mapping[str, _TableVersion]) -> None:
        commit_id = uuid4().hex
        for name, version in versions.items():
            manifest = json.dumps({"marker": commit_id, **version._asdict()}) + "\n"
            self.folder.create(
                _get_version_path(name, self._version_count(name)), manifest.encode()
            )
        self.folder.create(f"_commits/{commit_id}")

    def _version_count(self, name: str) -> int:
        """Count versions by exponential search, which relies on contiguous version numbers."""

        def is_missing(number: int) -> bool:
            return not self.folder.exists(_get_version_path(name, number))

        upper_bound = 0
        while not is_missing(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return bisect_left(
            range(upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def _current(self, name: str) -> _TableVersion | None:
        for number in reversed(range(self._version_count(name))):
            # A manifest without a trailing newline was only partially written.
            if (manifest := self.folder.read(_get_version_path(name, number))).endswith(
                b"\n"
            ):
                fields = json.loads(manifest)
                if self.folder.exists("_commits", fields.pop("marker")):
                    return _TableVersion(**fields)
        return None

    def _required(self, name: str) -> _TableVersion:
        if (version := self._current(name)) is None:
            raise FileNotFoundError(f"no table {name} in {self.folder.path()}")
        return version

    def _merged(
        self,
        name: str,
        version: _TableVersion,
        among: DataFrame | None = None,
        with_gone: bool = True,
    ) -> DataFrame:
        schema = StructType.fromJson(version.schema).add(_WRITE_COLUMN, "string")
        reader = self.spark.read.schema(schema).option(
            "basePath", self.folder.path(name)
        )
        paths = [self.folder.path(name, part) for part in version.parts]
        rows = reader.parquet(*paths) if paths else create_empty_df(self.spark, schema)
        if among is not None:
            rows = skew_join(rows, among, among.columns, "left_semi")
        if version.key and len(paths) > 1:
            newest_first = map(desc, [_WRITE_COLUMN, *version.partition_by])
            recency_rank = rank().over(
                Window.partitionBy(*version.key).orderBy(*newest_first)
            )
            rows = rows.withColumn("_age", recency_rank).filter("_age = 1")
        rows = rows.select(*schema.names[:-1])
        return (
            rows
            if with_gone or TOMBSTONE_COLUMN not in schema.names
            else rows.filter(~rows[TOMBSTONE_COLUMN]).drop(TOMBSTONE_COLUMN)
        )


def _get_version_path(name: str, number: int) -> str:
    return f"{name}/_versions/{number:08d}.json"
