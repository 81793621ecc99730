"""Tests for ARC and WARC handling. All archives are synthetic; some are deliberately corrupted."""

import base64
import gzip
import hashlib
import io
import random
import zlib
from pathlib import Path

import pytest

from refreshops.llm import arc, warc
from refreshops.llm.gzip_members import VerifiedMemberReader
from tests.llm.support import with_conflicting_columns
from tests.support import collect_sorted_rows

HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n"


def make_archive_record(
    version, url, content, date="19961104142103", kind="text/html", length=None
):
    v2_fields = " 200 - - 0 old.arc" if version == 2 else ""
    header = f"{url} 192.0.2.7 {date} {kind}{v2_fields} {len(content) if length is None else length}\n"
    return header.encode() + content + b"\n"


def description(version):
    return make_archive_record(
        version, "filedesc://old.arc", f"{version} 0 Example\nlegend\n".encode()
    )


def sha1(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


@pytest.fixture
def convert(spark, tmp_path, out_dir):
    def run_conversion(*files, **options):
        (tmp_path / "arc").mkdir()
        for index, content in enumerate(files):
            (tmp_path / "arc" / f"{index}.arc").write_bytes(content)
        errors_df = arc.convert_arc_to_warc(
            spark, str(tmp_path / "arc"), out_dir, **options
        )
        warc_df = warc.read_warc(spark, out_dir)
        assert warc_df.filter("problem IS NOT NULL").isEmpty()
        captures_df = warc_df.filter("record_type NOT IN ('warcinfo', 'metadata')")
        return captures_df, collect_sorted_rows(errors_df, "problem")

    return run_conversion


@pytest.mark.parametrize("version", [1, 2])
@pytest.mark.parametrize("pack", [bytes, gzip.compress], ids=["plain", "compressed"])
def test_converts_all_records_with_synthesised_fields(convert, version, pack):
    edge_case_body = (
        bytes(range(256))
        + b"\r\n\r\nWARC/1.1\r\n"
        + make_archive_record(version, "http://inner/", b"x")
    )
    records = [
        description(version),
        make_archive_record(
            version,
            "http://a.example/with space/é",
            HTTP_HEADER + edge_case_body,
            kind="text/html; x=y",
        ),
        make_archive_record(
            version, "dns:a.example", b"192.0.2.7", "199611041421", "text/dns"
        ),
        make_archive_record(
            version, "ftp://a.example/", b"", "19961104142103999", "no-type"
        ),
    ]
    captures_df, errors = convert(b"".join(map(pack, records)))
    assert not errors
    escaped_url = "http://a.example/with%20space/%C3%A9"
    assert collect_sorted_rows(
        captures_df, "url", "record_type", "date", "content_type"
    ) == [
        ("dns:a.example", "response", "1996-11-04T14:21:00Z", "text/dns"),
        (
            "ftp://a.example/",
            "resource",
            "1996-11-04T14:21:03Z",
            "application/octet-stream",
        ),
        (escaped_url, "response", "1996-11-04T14:21:03Z", warc.HTTP_RESPONSE),
    ]
    blocks = [(b"", b""), (b"", b"192.0.2.7"), (HTTP_HEADER, edge_case_body)]
    expected = [
        (header, payload, sha1(payload), "192.0.2.7") for header, payload in blocks
    ]
    assert (
        collect_sorted_rows(
            captures_df, "http_head", "payload", "payload_digest", "ip_address"
        )
        == expected
    )


@pytest.mark.parametrize(("min_bytes", "empty_type"), [(0, "revisit"), (1, "response")])
def test_duplicate_payloads_become_revisits_of_earliest_capture(
    convert, without_broadcasts, min_bytes, empty_type
):
    def make_arc_file(version, *captures):
        return description(version) + b"".join(
            make_archive_record(
                version, f"http://{day}/", HTTP_HEADER + body, f"2000010{day}000000"
            )
            for day, body in captures
        )

    files = (
        make_arc_file(1, (3, b"same"), (4, b""), (3, b"same")),
        make_arc_file(2, (1, b"same"), (2, b"other"), (5, b"")),
    )
    captures_df, _ = convert(*files, min_revisit_bytes=min_bytes)
    resolved_df = warc.resolve_revisits(with_conflicting_columns(captures_df), "url")
    assert collect_sorted_rows(
        resolved_df, "url", "record_type", "payload", "payload_bytes", "original.url"
    ) == [
        ("http://1/", "response", b"same", 4, None),
        ("http://2/", "response", b"other", 5, None),
        *[("http://3/", "revisit", b"", 4, "http://1/")] * 2,
        ("http://4/", "response", b"", 0, None),
        (
            "http://5/",
            empty_type,
            b"",
            0,
            "http://4/" if empty_type == "revisit" else None,
        ),
    ]
    assert len(set(collect_sorted_rows(captures_df, "record_id"))) == 6


def test_writes_one_gzip_member_per_record_regardless_of_size(convert, out_dir):
    long_body = b"long " * 4_000_000
    duplicate_records = make_archive_record(1, "http://a/", HTTP_HEADER + long_body) * 2
    captures_df, _ = convert(
        description(1) + duplicate_records + make_archive_record(1, "x:y", b"z")
    )
    assert collect_sorted_rows(captures_df, "payload_bytes") == [
        (0,),
        (1,),
        (len(long_body),),
    ]
    (path,) = Path(out_dir).glob("*.warc.gz")
    remaining, members = path.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    records = list(filter(None, members))
    assert len(records) == 5 and b"WARC-Type: warcinfo" in records[0]
    assert all(
        r.startswith(b"WARC/1.1\r\n") and r.endswith(b"\r\n\r\n") for r in records
    )


@pytest.mark.parametrize("file_bytes", [0, 20_000])
def test_splits_large_partition_into_size_limited_files(convert, out_dir, file_bytes):
    bodies = [random.Random(n).randbytes(2000) for n in range(30)]
    archive = description(1) + b"".join(
        make_archive_record(1, "x:y", body) for body in bodies
    )
    captures_df, _ = convert(archive, file_bytes=file_bytes)
    assert collect_sorted_rows(captures_df, "payload") == sorted(zip(bodies))
    files = [path.read_bytes() for path in Path(out_dir).glob("*.warc.gz")]
    assert len(files) > 3 and max(map(len, files)) < file_bytes + 3000
    assert all(
        gzip.decompress(f).startswith(b"WARC/1.1\r\nWARC-Type: warcinfo") for f in files
    )


def test_reports_corruption_and_keeps_valid_records(convert):
    def make_valid_record(name):
        return make_archive_record(1, f"x:{name}", name.encode())

    captures_df, errors = convert(
        description(1) + b"garbage\nmore garbage\n" + make_valid_record("a"),
        description(1)
        + make_archive_record(1, "x:short", b"12345", length=3)
        + make_valid_record("b"),
        description(1)
        + make_archive_record(1, "x:long", b"12345", length=10**15)
        + make_valid_record("c"),
        description(1)
        + make_archive_record(1, "x:date", b"", date="19961399000000")
        + make_valid_record("d"),
        gzip.compress(description(1) + make_valid_record("e"))
        + gzip.compress(make_valid_record("cut" * 99))[:-30],
        description(3) + make_valid_record("future"),
    )
    assert collect_sorted_rows(captures_df, "url") == [
        (f"x:{name}",) for name in "abcde"
    ]
    expected_errors = ["unreadable header", "wrong length"] * 2
    expected_errors += ["damaged compression", "unknown version"]
    assert errors == sorted(zip(expected_errors))


@pytest.mark.parametrize("version", [1, 2])
def test_skips_only_gzip_members_with_invalid_checksums(convert, version):
    records = [
        description(version),
        *(make_archive_record(version, f"x:{n}", b"body %d" % n) for n in range(6)),
    ]
    archive = b"".join(
        gzip.compress(record, compresslevel=0) for record in records
    ) + bytes(512)
    for n in (1, 2, 4):
        archive = archive.replace(b"body %d" % n, b"BODY %d" % n)
    captures_df, errors = convert(archive)
    assert collect_sorted_rows(captures_df, "url", "payload") == [
        (f"x:{n}", b"body %d" % n) for n in (0, 3, 5)
    ]
    assert errors == [("damaged compression",)] * 2


def test_bit_flip_drops_at_most_the_affected_gzip_member():
    rng = random.Random(5)
    contents = [rng.randbytes(rng.randint(1, 3000)) * 3 for _ in range(6)]
    for _ in range(300):
        members, corrupt_idx = [
            bytearray(gzip.compress(part)) for part in contents
        ], rng.randrange(6)
        members[corrupt_idx][
            rng.randrange(len(members[corrupt_idx]))
        ] ^= 1 << rng.randrange(8)
        stream = io.BufferedReader(VerifiedMemberReader(memoryview(b"".join(members))))
        actual, gaps = stream.read(), stream.raw.gaps
        assert gaps <= {sum(map(len, contents[:corrupt_idx]))}
        assert actual == b"".join(
            part for n, part in enumerate(contents) if n != corrupt_idx or not gaps
        )
        position = stream.seek(rng.randrange(len(actual)))
        assert stream.read() == actual[position:]


def test_recovers_complete_records_from_truncated_single_member_gzip(convert):
    last_record = make_archive_record(
        1, "x:cut", random.Random(1).randbytes(500).hex().encode()
    )
    captures_df, errors = convert(
        gzip.compress(
            description(1) + make_archive_record(1, "x:a", b"a") + last_record
        )[:-99]
    )
    assert collect_sorted_rows(captures_df, "url") == [("x:a",)]
    assert errors == [("damaged compression",), ("wrong length",)]


def test_read_warc_continues_after_malformed_records(spark, tmp_path):
    def make_record(url, length=4):
        return f"WARC/1.0\r\nWARC-Target-URI: {url}\r\nContent-Length: {length}\r\n\r\nbody\r\n\r\n"

    parts = [
        make_record("x:a"),
        "garbage\nWARC/ garbage\n",
        make_record("x:b"),
        make_record("x:long", 99),
    ]
    parts += [
        make_record("x:c"),
        make_record("x:none", "?"),
        make_record("x:short", 1),
        make_record("x:d"),
    ]
    (tmp_path / "bad.warc.gz").write_bytes(
        b"".join(gzip.compress(p.encode()) for p in parts)
    )
    assert collect_sorted_rows(
        warc.read_warc(spark, str(tmp_path)), "url", "problem"
    ) == [
        (None, "malformed header"),
        *((f"x:{name}", None) for name in "abcd"),
        *[
            ("x:long", "wrong length"),
            ("x:none", "malformed header"),
            ("x:short", "wrong length"),
        ],
    ]


def test_read_warc_detects_digest_mismatch_and_truncation(
    spark, convert, out_dir, tmp_path
):
    convert(
        description(1)
        + make_archive_record(1, "x:a", b"first")
        + make_archive_record(1, "x:b", b"second")
    )
    (path,) = Path(out_dir).glob("*.warc.gz")
    corrupted = gzip.decompress(path.read_bytes()).replace(b"first", b"First")
    (tmp_path / "bad.warc").write_bytes(corrupted[:-6])
    errors_df = warc.read_warc(spark, str(tmp_path / "bad.warc")).dropna(
        subset="problem"
    )
    assert collect_sorted_rows(errors_df, "url", "problem") == [
        ("x:a", "wrong digest"),
        ("x:b", "wrong length"),
    ]


def test_write_warc_handles_nulls_and_escapes_newlines_in_headers(spark, out_dir):
    record = {"record_type": "resource", "url": "x:a\r\nWARC-Type: forged"}
    warc.write_warc(
        with_conflicting_columns(spark.createDataFrame([record], warc.columns())),
        out_dir,
    )
    result_df = warc.read_warc(spark, out_dir).filter("record_type != 'warcinfo'")
    expected = [("resource", "x:a%0D%0AWARC-Type: forged", None, b"")]
    assert (
        collect_sorted_rows(result_df, "record_type", "url", "problem", "payload")
        == expected
    )


def test_empty_input_produces_no_records(convert):
    captures_df, errors = convert()
    assert captures_df.isEmpty() and not errors
