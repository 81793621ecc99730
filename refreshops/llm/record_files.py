"""Read and write files with one gzip member per record, such as web archives, using Spark I/O.

Spark's writers commit each task's output only once and work with any storage backend, so a lost
executor leaves no partial or duplicate archives.
"""

import gzip
import io
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from refreshops.files import Folder
from refreshops.llm.gzip_members import GZIP_MAGIC_PATTERN, VerifiedMemberReader
from refreshops.llm.workers import prepare_workers

Record = dict[str, object]

# Each file is written and read as a single value, so this bounds per-task memory.
FILE_BYTES = 16 << 20

_EMPTY_MEMBER = gzip.compress(b"", mtime=0)
_BATCH_BYTES = 1 << 20


def gzip_member(
    record: bytes, level: int = 1, strategy: int = zlib.Z_DEFAULT_STRATEGY
) -> bytes:
    """Compress a record as a standalone gzip member so that readers can seek to it."""
    compressor = zlib.compressobj(level, wbits=31, strategy=strategy)
    return compressor.compress(record) + compressor.flush()


def write_records(
    df: DataFrame,
    serialize: Callable[[Iterator[Record]], Iterable[bytes]],
    out_dir: str,
    suffix: str,
    compress: Callable[[bytes], bytes] = gzip_member,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Serialize and compress the rows of each partition into files in a new directory.

    Output rolls over to a new file after the row that brings the current one to ``file_bytes``,
    regardless of partition size.
    """

    def build_file_content(
        first_row: Record, remaining_rows: Iterator[Record]
    ) -> bytearray:
        content = bytearray()

        def iter_rows_until_full() -> Iterator[Record]:
            yield first_row
            while (
                len(content) < file_bytes
                and (row := next(remaining_rows, None)) is not None
            ):
                yield row

        for record in serialize(iter_rows_until_full()):
            content += compress(record)
        return content

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        remaining_rows = (row for batch in batches for row in _iter_rows(batch))
        for first_row in remaining_rows:
            content = _strip_trailing_zero(
                build_file_content(first_row, remaining_rows)
            )
            yield pa.record_batch({"content": pa.array([content], pa.binary())})

    prepare_workers()
    # The text writer copies bytes verbatim, and its line separator restores the stripped zero byte.
    lines = df.mapInArrow(serialize_partition, "content binary").selectExpr(
        "string(content)"
    )
    lines.write.option("maxRecordsPerFile", 1).text(
        out_dir, compression="none", lineSep="\0"
    )
    folder = Folder(df.sparkSession, out_dir)
    for name in folder.children():
        if name.endswith(".txt"):
            folder.rename(name, name.removesuffix(".txt") + suffix)


def read_records(
    spark: SparkSession,
    path: str,
    parse: Callable[[str, BinaryIO], Iterator[Record]],
    columns: str,
) -> DataFrame:
    """Parse each file under ``path``, gzipped or uncompressed, into rows with ``columns``.

    Each row also has its source ``file`` and a ``problem``, which is null for valid records. Each
    run of corrupt gzip members produces one error row, and reading resumes after it. A task loads
    one raw file at a time, so files must be well under Spark's 2 GB limit for a single value.
    """
    schema = StructType.fromDDL(f"file string, problem string, {columns}")
    arrow_schema = to_arrow_schema(schema)

    def parse_file(name: str, content: pa.Buffer) -> Iterator[Record]:
        stream, corrupt_offsets = pa.BufferReader(content), ()
        if GZIP_MAGIC_PATTERN.match(content):
            stream = VerifiedMemberReader(memoryview(content))
            corrupt_offsets = stream.gaps
        yield from (
            {"file": name, **record}
            for record in parse(name, io.BufferedReader(stream))
        )
        yield from (
            {"file": name, "offset": offset, "problem": "damaged compression"}
            for offset in corrupt_offsets
        )

    def parse_partition(
        file_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in file_batches:
            for name, content in zip(batch["path"].to_pylist(), batch["content"]):
                for records in _batch_by_size(
                    parse_file(name, content.as_buffer()), _estimate_record_bytes
                ):
                    yield pa.RecordBatch.from_pylist(records, arrow_schema)

    prepare_workers()
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return files.select("path", "content").mapInArrow(parse_partition, schema)


def read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so an oversized length is never preallocated."""
    chunks = []
    while length and (chunk := stream.read(min(length, _BATCH_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _strip_trailing_zero(members: bytearray) -> memoryview:
    """Strip the trailing zero byte from concatenated gzip members.

    A member ends with the high byte of its uncompressed size. If that byte is nonzero, an empty
    member is appended first.
    """
    return memoryview(members + _EMPTY_MEMBER if members[-1] else members)[:-1]


def _iter_rows(batch: pa.RecordBatch) -> Iterator[Record]:
    rows_per_slice = max(1, batch.num_rows * _BATCH_BYTES // max(batch.nbytes, 1))
    for start in range(0, batch.num_rows, rows_per_slice):
        yield from batch.slice(start, rows_per_slice).to_pylist()


def _estimate_record_bytes(record: Record) -> int:
    return 512 + len(record.get("payload") or b"")


def _batch_by_size(items: Iterable, size_fn: Callable) -> Iterator[list]:
    batch, batch_bytes = [], 0
    for item in items:
        batch.append(item)
        batch_bytes += size_fn(item)
        if batch_bytes >= _BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
