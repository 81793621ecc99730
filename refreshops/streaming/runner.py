"""Run streaming queries that keep the tables in a store up to date."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from refreshops.session import create_empty_df, is_local_session
from refreshops.sources import DataDir, Tables, TableStore

# Late data is always processed, so no watermark evicts state and it must be stored off-heap.
# These defaults apply only to keys that are not already set on the session.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count adds a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Callback that receives the rows updated by a micro-batch and reads them only once.
BatchHandler = Callable[[DataFrame], object]


class StreamRun:
    """A single run of a streaming job, including its sources, queries and output store.

    Offsets and state are checkpointed under ``_streams`` in the store, so a run with the same
    ``out_dir`` resumes where the previous one stopped. An interrupted micro-batch is replayed with
    the same rows, so handlers must be idempotent.

    By default, a run processes all available files and terminates. If ``every`` is set to a trigger
    interval such as ``"5 seconds"``, it polls for new files until it is stopped.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: DataDir,
        out_dir: str | None,
        every: str | None = None,
        files_per_batch: int = 10_000,
    ):
        self.tables = Tables(spark, data_dir)
        self.store = TableStore(spark, out_dir)
        self._trigger = {"processingTime": every} if every else {"availableNow": True}
        self._files_per_batch = files_per_batch
        self._upkeep: dict[str, tuple[DataFrame, BatchHandler]] = {}

    def feed(self, name: str) -> DataFrame:
        """Read an input table's incoming files as a stream."""
        return self.tables.stream(name, self._files_per_batch)

    def keep(
        self, table: str, stream_df: DataFrame, key_columns: Sequence[str]
    ) -> None:
        """Register a sink that upserts each micro-batch's updated rows into ``table``."""
        self.on_changes(
            table, stream_df, lambda df: self.store.upsert(table, df, key_columns)
        )

    def on_changes(
        self, table: str, stream_df: DataFrame, handler: BatchHandler
    ) -> None:
        """Register ``handler`` to maintain ``table`` from each micro-batch's updated rows."""
        self._upkeep[table] = stream_df, handler

    def run(self) -> TableStore:
        """Run all queries concurrently until they finish or one fails.

        On success, every output table is guaranteed to exist.
        """
        queries: list[StreamingQuery] = []
        try:
            for table, (stream_df, handler) in self._upkeep.items():
                queries.append(self._start(table, stream_df, handler))
            # Poll the queries in turn so that a failure in any of them is raised.
            while queries:
                queries = [query for query in queries if not query.awaitTermination(1)]
        finally:
            for query in queries:
                query.stop()
        for table, (stream_df, handler) in self._upkeep.items():
            if not self.store.exists(table):
                handler(create_empty_df(self.store.spark, stream_df.schema))
        return self.store

    def _start(
        self, table: str, stream_df: DataFrame, handler: BatchHandler
    ) -> StreamingQuery:
        writer = (
            stream_df.writeStream.outputMode("update")
            .option("checkpointLocation", self.store.folder.path("_streams", table))
            .trigger(**self._trigger)
            .foreachBatch(lambda batch_df, _: handler(batch_df))
        )
        with _temporary_state_conf(self.store.spark):
            return writer.start()


@contextmanager
def _temporary_state_conf(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store defaults to any unset config keys.

    A query copies the session config when it starts, so they are only needed during startup.
    """
    defaults = dict(STATE_CONF)
    if is_local_session(spark):
        # State partitions are never coalesced, and exceeding the core count only adds files.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
