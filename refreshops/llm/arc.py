"""Convert legacy ARC archives (versions 1 and 2) to WARC.

An ARC record is a header line followed by the number of bytes it declares. The header fields
depend on the version, given in the file's leading ``filedesc`` record. ARC has no record IDs,
record types, digests or time zones, so these are synthesised during conversion.
"""

import re
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession

from refreshops.llm import warc
from refreshops.llm.record_files import FILE_BYTES, Record, read_records, read_up_to
from refreshops.session import stage

# Header line pattern for each version. Old crawlers left spaces in URLs and content types, and
# wrote timestamps with fewer or more than 14 digits.
_HEADER_PREFIX = (
    rb"(?P<url>[A-Za-z][\w+.-]*+:.*?) (?P<ip>\S++) (?P<date>\d{12,17}) (?P<type>.*?)"
)
HEADER_PATTERNS = {
    b"1": re.compile(_HEADER_PREFIX + rb" (?P<length>\d{1,18})\r?\n"),
    b"2": re.compile(
        _HEADER_PREFIX
        + rb" (?P<status>\S++) (?P<checksum>\S++) (?P<location>\S++) (?P<offset>\d++)"
        rb" (?P<file>\S++) (?P<length>\d{1,18})\r?\n"
    ),
}

_MAX_LINE_BYTES = 1 << 20
_MISSING_IP_VALUES = (b"0", b"-", b"0.0.0.0")
_VISIBLE_ASCII = bytes(range(0x21, 0x7F))


def convert_arc_to_warc(
    spark: SparkSession,
    arc_path: str,
    out_dir: str,
    order_by: Column | str = "date",
    min_revisit_bytes: int = 0,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Convert ARC files under ``arc_path`` to WARC in a new directory and report corrupt records.

    Responses with identical payloads of at least ``min_revisit_bytes``, including empty ones, are
    deduplicated: the first by ``order_by`` (any expression over the ``read_arc`` columns) is stored
    and the rest become revisit records. Ties are broken by record ID. Records are never truncated,
    and empty input produces no records. Payloads are read twice, and shuffled only if there are too
    many revisits to broadcast. Output files roll over once they reach ``file_bytes``.
    """
    index_df = stage(read_arc(spark, arc_path, with_payloads=False))
    valid_df = read_arc(spark, arc_path).filter("problem IS NULL")
    with_revisits_df = warc.mark_revisits(
        valid_df, index_df, order_by, min_revisit_bytes
    )
    warc.write_warc(with_revisits_df, out_dir, file_bytes=file_bytes)
    return index_df.filter("problem IS NOT NULL").select("file", "offset", "problem")


def read_arc(spark: SparkSession, path: str, with_payloads: bool = True) -> DataFrame:
    """Read all ARC files under ``path`` as the equivalent WARC records.

    ``filedesc`` records become ``metadata``, HTTP and DNS responses become ``response``, and all
    others become ``resource``. Record IDs are derived from the file and offset, so they are stable
    across reads. Timestamps are assumed to be UTC. Each unparseable section or record with an
    incorrect length yields one row with ``problem`` set, and parsing resumes at the next header.
    """
    return read_records(spark, path, _parse_arc_records, warc.columns(with_payloads))


def _parse_arc_records(file: str, stream: BinaryIO) -> Iterator[Record]:
    # The v1 pattern also matches a v2 filedesc header, since both end with the length field.
    pattern = HEADER_PATTERNS[b"1"]
    position = 0
    is_resyncing = False
    while line := stream.readline(_MAX_LINE_BYTES):
        offset, position = position, position + len(line)
        if line.isspace():
            continue
        is_filedesc = line.startswith(b"filedesc:")
        header = (HEADER_PATTERNS[b"1"] if is_filedesc else pattern).fullmatch(line)
        date = header and _to_iso_timestamp(header["date"].decode())
        if not date:
            if not is_resyncing:
                yield {"offset": offset, "problem": "unreadable header"}
            is_resyncing = True
            continue

        content = read_up_to(stream, length := int(header["length"]))
        # Some writers include the trailing blank line in the filedesc record's length.
        separator = b"" if is_filedesc else stream.readline(2)
        is_resyncing = len(content) < length or separator not in (b"\n", b"\r\n", b"")
        if is_resyncing:
            yield {"offset": offset, "problem": "wrong length"}
            stream.seek(position)
            continue
        position += length + len(separator)
        if is_filedesc and not (
            pattern := HEADER_PATTERNS.get(content.partition(b" ")[0])
        ):
            yield {"offset": offset, "problem": "unknown version"}
            return
        metadata = {
            "offset": offset,
            "record_id": warc.record_id(f"{file}#{offset}"),
            "date": date,
        }
        yield metadata | _to_warc_record(header, content)


def _to_warc_record(header: re.Match, content: bytes) -> Record:
    scheme = header["url"].partition(b":")[0].lower()
    http_head = b""
    payload = content
    record_type = "resource"
    content_type = header["type"].decode("latin-1")
    if scheme == b"filedesc":
        record_type = "metadata"
        content_type = "text/plain"
    elif scheme == b"dns":
        record_type = "response"
    elif content.startswith(b"HTTP/"):
        record_type = "response"
        content_type = warc.HTTP_RESPONSE
        http_head, payload = warc.split_http(content)
    return {
        "record_type": record_type,
        "url": quote(header["url"], _VISIBLE_ASCII),
        "ip_address": (
            None
            if header["ip"] in _MISSING_IP_VALUES
            else header["ip"].decode("latin-1")
        ),
        "content_type": (
            content_type if "/" in content_type else "application/octet-stream"
        ),
        "payload_digest": warc.digest(payload),
        "http_head": http_head,
        "payload": payload,
        "payload_bytes": len(payload),
    }


def _to_iso_timestamp(digits: str) -> str | None:
    try:
        return (
            datetime.fromisoformat(f"{digits[:8]}T{digits[8:14]:0<6}").isoformat() + "Z"
        )
    except ValueError:
        return None
