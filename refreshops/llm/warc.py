"""Write, deduplicate and read WARC 1.1 archives (ISO 28500).

Each record is a row containing its header ``FIELDS`` and its content block, split into two columns:
``http_head``, which is empty unless the block is an HTTP message, and ``payload``.
"""

import hashlib
import re
from base64 import b32encode
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    length,
    lit,
    nvl2,
    octet_length,
    struct,
    to_json,
)

from refreshops.llm.record_files import (
    FILE_BYTES,
    Record,
    gzip_member,
    read_records,
    read_up_to,
    write_records,
)
from refreshops.llm.tables import size_aware_join
from refreshops.session import stage

# Maps record columns to WARC header fields.
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "ip_address": "WARC-IP-Address",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
HTTP_RESPONSE = "application/http; msgtype=response"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_WRITE_COLUMNS = (*FIELDS, "http_head", "payload")
_RECORD_END = b"\r\n\r\n"
_VERSION = re.compile(rb"WARC/[0-9]\.[0-9]++\r?\n")
_HEAD_END = re.compile(rb"\r?\n\r?\n")
_FIELD = re.compile(r"\n([^:\n]++):[ \t]*+([^\r\n]*+)")
_FIELD_TO_COLUMN = {field.lower(): column for column, field in FIELDS.items()}


def columns(with_payloads: bool = True) -> str:
    """Return the record schema as a DDL string. ``payload_bytes`` is always included."""
    fields = ", ".join(f"{column} string" for column in FIELDS)
    payload = ", payload binary" if with_payloads else ""
    return f"offset long, {fields}, http_head binary, payload_bytes long{payload}"


def digest(content: bytes) -> str:
    """Return the WARC digest of ``content``: its base32-encoded SHA-1 with a ``sha1:`` prefix."""
    return "sha1:" + b32encode(hashlib.sha1(content).digest()).decode()


def record_id(name: str) -> str:
    """Return a deterministic record id (UUIDv5) derived from ``name``."""
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, name)}>"


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into its head, including the trailing blank line, and its payload."""
    match = _HEAD_END.search(block)
    end = match.end() if match else len(block)
    return block[:end], block[end:]


def mark_revisits(
    records: DataFrame,
    index: DataFrame,
    order_by: Column | str = "date",
    min_bytes: int = 0,
) -> DataFrame:
    """Deduplicate responses by payload, replacing duplicates with revisits of the original.

    ``index`` holds the same records, ideally read without payloads. The original is the first by
    ``order_by``, then by record id. Payloads smaller than ``min_bytes`` are never deduplicated.
    """
    responses = index.filter("record_type = 'response'").filter(
        col("payload_bytes") >= min_bytes
    )
    dedup_keys = ["payload_digest", "payload_bytes"]
    capture = struct(struct(order_by), "record_id", "url", "date").alias("capture")
    captures = stage(responses.select(*dedup_keys, capture))
    groups = captures.groupBy(*dedup_keys).agg(
        F.min("capture").alias("first"), expr("count(*) AS n")
    )
    duplicates = size_aware_join(
        captures,
        groups.filter("n > 1"),
        dedup_keys,
        extra_bytes=_json_byte_size("first"),
    )
    revisits = duplicates.select("capture.record_id", "first").filter(
        "record_id != first.record_id"
    )

    revisit_values = {
        "record_type": lit("revisit"),
        "profile": lit(REVISIT_PROFILE),
        "refers_to": col("first.record_id"),
        "refers_to_url": col("first.url"),
        "refers_to_date": col("first.date"),
        "payload": lit(b""),
    }
    updates = {
        name: nvl2("first", value, name) for name, value in revisit_values.items()
    }
    joined = size_aware_join(
        records.select(*_WRITE_COLUMNS),
        revisits,
        "record_id",
        "left",
        _json_byte_size("first"),
    )
    return joined.withColumns(updates).select(*_WRITE_COLUMNS)


def write_warc(
    records: DataFrame, out_dir: str, level: int = 1, file_bytes: int = FILE_BYTES
) -> None:
    """Write a new directory of ``.warc.gz`` files, each starting with a warcinfo record.

    Records are never split, so a file may exceed ``file_bytes`` by up to one record. Null fields
    are omitted, a null head or payload is written as empty, and extra columns are ignored.
    """
    output_df = records.select(*_WRITE_COLUMNS)
    compress = partial(gzip_member, level=level)
    write_records(
        output_df, _serialize_records, out_dir, ".warc.gz", compress, file_bytes
    )


def read_warc(spark: SparkSession, path: str, with_payloads: bool = True) -> DataFrame:
    """Read all WARC files under ``path``. ``offset`` is measured in uncompressed bytes.

    ``problem`` is set for records whose block fails the SHA-1 check. It is also set for malformed
    or truncated records, after which parsing resumes at the next WARC version line.
    """
    return read_records(spark, path, _parse_warc_records, columns(with_payloads))


def resolve_revisits(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Look up each revisit's original response to get its ``payload_bytes`` and ``extra_cols``.

    ``extra_cols`` go in the ``original`` struct. Both ``payload_bytes`` and ``original`` are null
    for a revisit whose response is missing from ``records``.
    """
    records = stage(records.drop("original"))
    referenced_ids = records.selectExpr("refers_to AS record_id").dropna().distinct()
    referenced = size_aware_join(
        records, referenced_ids, "record_id", "left_semi", length("record_id")
    )
    original = F.min(struct("payload_bytes", *extra_cols)).alias("original")
    originals = referenced.groupBy(col("record_id").alias("refers_to")).agg(original)
    resolved = size_aware_join(
        records, originals, "refers_to", "left", _json_byte_size("original")
    )
    full_size = expr(
        "if(record_type = 'revisit', original.payload_bytes, payload_bytes)"
    )
    return resolved.withColumn("payload_bytes", full_size).select(
        *records.columns, "original"
    )


def _json_byte_size(struct_col: str) -> Column:
    return octet_length(to_json(struct_col))


def _serialize_records(records: Iterator[Record]) -> Iterator[bytes]:
    for i, record in enumerate(records):
        if not i:
            warcinfo = {
                "record_type": "warcinfo",
                "record_id": record_id(f"warcinfo before {record['record_id']}"),
                "date": record["date"],
                "content_type": "application/warc-fields",
            }
            yield _serialize_record(
                warcinfo, b"software: refreshops\r\nformat: WARC File Format 1.1\r\n"
            )
        yield _serialize_record(
            record, (record["http_head"] or b"") + (record["payload"] or b"")
        )


def _serialize_record(fields: Record, block: bytes) -> bytes:
    lines = ["WARC/1.1"]
    for column, field in FIELDS.items():
        if (value := fields.get(column)) is not None:
            lines.append(f"{field}: " + value.replace("\r", "%0D").replace("\n", "%0A"))
    lines += f"WARC-Block-Digest: {digest(block)}", f"Content-Length: {len(block)}"
    return b"".join(("\r\n".join(lines).encode(), _RECORD_END, block, _RECORD_END))


def _parse_warc_records(_file: str, stream: BinaryIO) -> Iterator[Record]:
    position, needs_resync = 0, False
    while version_line := stream.readline():
        offset = position
        position = position + len(version_line)
        if not _VERSION.fullmatch(version_line):
            if not (needs_resync or version_line.isspace()):
                needs_resync = True
                yield {"offset": offset, "problem": "malformed header"}
            continue
        lines = [version_line]
        while lines[-1].strip():
            lines.append(stream.readline())
        header = b"".join(lines)
        unfolded = (
            header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
        )
        fields = {name.lower(): value for name, value in _FIELD.findall(unfolded)}
        record = {
            column: fields.get(field) for field, column in _FIELD_TO_COLUMN.items()
        }
        record["offset"], position = offset, offset + len(header)

        content_length = fields.get("content-length", "").strip()
        if needs_resync := not re.fullmatch("[0-9]{1,18}", content_length):
            yield record | {"problem": "malformed header"}
            continue
        block = read_up_to(stream, int(content_length))
        if needs_resync := stream.read(len(_RECORD_END)) != _RECORD_END:
            yield record | {"problem": "wrong length"}
            stream.seek(position)
            continue
        expected_digest = fields.get("warc-block-digest", "")
        if expected_digest.startswith("sha1:") and expected_digest != digest(block):
            record["problem"] = "wrong digest"
        is_http = fields.get("content-type", "").startswith("application/http")
        head, payload = split_http(block) if is_http else (b"", block)
        yield record | {
            "http_head": head,
            "payload": payload,
            "payload_bytes": len(payload),
        }
        position += len(block) + len(_RECORD_END)
