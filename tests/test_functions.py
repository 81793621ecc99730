import json
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col

from refreshops.functions import documents, labels, messages, statuses, text, times
from refreshops.functions.aggregates import unique_value_or_default
from refreshops.functions.connections import parse_connection_settings
from tests.support import at, collect_sorted_rows


@pytest.fixture
def assert_maps(spark):
    def assert_mapping(function, expected, data_type="string"):
        df = spark.createDataFrame(
            [(value,) for value in expected], f"value {data_type}"
        )
        assert dict(df.select("value", function(col("value"))).collect()) == expected

    return assert_mapping


def test_trimmed_strips_unicode_whitespace_but_not_zero_width_space(assert_maps):
    padded = "\t a b\N{IDEOGRAPHIC SPACE}\xa0\n"
    zero_width = "\N{ZERO WIDTH SPACE}a"
    assert_maps(
        text.trimmed, {padded: "a b", " \x85": None, zero_width: zero_width, None: None}
    )


def test_split_names_drops_blanks_and_duplicates(assert_maps):
    assert_maps(text.split_names, {" b | |a|b\t": ["b", "a"], "|": [], None: []})


def test_whole_number_accepts_only_ascii_32_bit_integers(assert_maps):
    invalid = dict.fromkeys(["2147483648", "1e1", "2.0", "٣", "1\n", "", "+"])
    assert_maps(text.whole_number, {"+07": 7, "-2147483648": -(2**31), **invalid})


def test_unquoted_strips_only_one_pair_of_enclosing_quotes(assert_maps):
    expected = {
        "'a\nb'": "a\nb",
        "''a''": "'a'",
        "'a": "'a",
        "'": "'",
        "'null'": None,
        "''": "",
    }
    assert_maps(text.unquoted, expected)


def test_iso_date_rejects_invalid_and_malformed_dates(assert_maps):
    invalid = dict.fromkeys(
        ["2026-02-29", "2026-3-5", "2026-03-05 10:00", "0000-01-01"]
    )
    assert_maps(times.iso_date, {"2024-02-29": date(2024, 2, 29), **invalid})


def test_service_time_truncates_to_microseconds(assert_maps):
    expected = {
        "2026-03-08T02:30:00.9999999Z": at("08 02:30:00.999999"),
        "2026-03-08T02:30:00": at("08 02:30"),
        "2026-03-08T02:30:00.12345678": None,
        "2026-03-08T24:00:00": None,
        "2026-03-08 02:30:00": None,
    }
    assert_maps(times.service_time, expected)


@pytest.mark.parametrize("zone", ["Europe/Warsaw", "Central European Standard Time"])
def test_to_local_time_handles_dst_transition(assert_maps, zone):
    expected = {
        at("29 00:59:59"): at("29 01:59:59"),
        at("29 01:00"): at("29 03:00"),
        None: None,
    }
    assert_maps(
        lambda value: times.to_local_time(value, zone), expected, "timestamp_ntz"
    )


def test_nearest_second_rounds_half_up_including_before_epoch(assert_maps):
    expected = {
        at("07 23:59:59.500000"): at("08 00:00"),
        at("08 02:30:00.499999"): at("08 02:30"),
        datetime(1969, 12, 31, 23, 59, 58, 400000): datetime(1969, 12, 31, 23, 59, 58),
    }
    assert_maps(times.nearest_second, expected, "timestamp_ntz")


def test_cycle_rolls_over_at_22_and_default_cutoff_at_midnight(assert_maps):
    prev_start = at("28 22:00")
    prev_end = at("29 21:59:59.999999")
    next_start = at("29 22:00")
    assert_maps(
        times.cycle_start,
        {prev_end: prev_start, next_start: next_start},
        "timestamp_ntz",
    )
    assert_maps(
        times.default_cutoff,
        {prev_end: prev_start, next_start: prev_start},
        "timestamp_ntz",
    )
    tokyo_time = at("30 08:00").replace(tzinfo=timezone(timedelta(hours=9)))
    assert times.default_cutoff_at(tokyo_time) == prev_start


def test_parse_json_object_accepts_only_well_formed_objects(assert_maps):
    # Synthetic inputs, deliberately malformed.
    malformed = [
        '{"a":"x"',
        '{"a":"x"} y',
        '{"a":"x"}}',
        "{'a':'x'}",
        '[{"a":"x"}]',
        '{"a":"x",}',
    ]
    malformed += [
        '{"a":"x"},"b":null',
        '{"a":"x"},"document":{"a":"y"}',
        '{"a":"x"},"1":null}}',
    ]
    expected = {
        ' \n{"a":"x"} ': "x",
        '{"A":"x"}': None,
        **dict.fromkeys([*malformed, "", None]),
    }
    assert_maps(
        lambda value: documents.parse_json_object(value, "struct<a:string>")["a"],
        expected,
    )


def test_canonical_json_matches_standard_library_output(assert_maps):
    sample_chars = "".join(map(chr, [*range(200), 0x2028, 0xFFFF, 0x1F600]))
    settings = [{"😀": sample_chars, "ｚ": "\\n \\u $1", "": None, "a": ""}, {"b": "x"}]
    expected = {json.dumps(obj): json.dumps(obj, sort_keys=True) for obj in settings}
    assert_maps(
        lambda value: documents.to_canonical_json(parse_connection_settings(value)),
        expected,
    )


def test_unknown_statuses_and_item_types_pass_through_unchanged(assert_maps):
    assert_maps(
        statuses.result_of, {"Cancelled": "Error", "Disabled": "Disabled", None: None}
    )
    assert_maps(statuses.run_type_of, {"CopyJob": "Execute", "Report": "Report"})


def test_value_and_header_normalization_is_consistent_and_idempotent(assert_maps):
    expected = {
        "Net %": "net_pct",
        "2025 P&L": "c_2025_p_and_l",
        "_#1__": "num_1",
        "在庫": "col",
    }
    assert_maps(
        labels.label_of, expected | {label: label for label in expected.values()}
    )
    assert labels.normalize_headers(expected) == list(expected.values())


def test_normalize_headers_resolves_name_collisions():
    assert labels.normalize_headers(["a_2", "a", "A", "a 3"]) == [
        "a_2",
        "a",
        "a_3",
        "a_3_2",
    ]


def test_tokenize_cause_uses_full_message_and_strips_variable_details(assert_maps):
    # Synthetic error messages.
    with_trace = "Row 7: «Sales» isn't in 'Q1 plan' of a_b.xlsx.\n  at step.run(line 3)\nSign-in lost."
    expected = {
        with_trace: ["row", "isn", "t", "in", "of", "sign-in", "lost"],
        '{"errorCode":"X","errorDescription":"Too slow, too slow"}': ["too", "slow"],
        '{"code":"ItemGone","message":"Refused."}': ["item", "gone", "refused"],
    }
    assert_maps(
        lambda value: messages.tokenize_cause(messages.extract_cause_text(value)),
        expected,
    )


def test_unique_value_or_default_treats_null_as_distinct_value(spark):
    rows = [(1, "a"), (1, "a"), (2, "a"), (2, None), (3, "a"), (3, "b"), (4, None)]
    groups = spark.createDataFrame(rows, "key int, value string").groupBy("key")
    expected = [(1, "a"), (2, "several"), (3, "several"), (4, None)]
    assert (
        collect_sorted_rows(groups.agg(unique_value_or_default("value", "several")))
        == expected
    )
