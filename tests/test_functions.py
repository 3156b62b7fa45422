"""Test column functions against fixed test vectors and Python's own formatting. Malformed inputs are synthetic."""

import csv
import io
import posixpath
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from ringledger.functions import durations, text, times
from ringledger.functions.calls import call_type_label
from tests.support import create_df, collect_rows

# Each example triggers a Spark job, so use a few examples that each hold a batch of values.
few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def batches(strategy):
    return st.lists(strategy, min_size=40, max_size=80)


def apply(spark, function, data_type, values):
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in collect_rows(df.select(function(F.col("value"))))]


def all_formats(duration):
    return F.array(
        durations.duration_elapsed(duration, strict=False),
        durations.duration_elapsed_or_zero(duration, strict=False),
        durations.duration_hms(durations.parse_seconds(duration)),
    )


DURATION_VECTORS = {
    "bigint": {
        None: ["00:00:00", "00:00:00", "00:00:00"],
        0: ["0:00:00", "00:00:00", "00:00:00"],
        36000: ["10:00:00", "10:00:00", "10:00:00"],
        86400: ["1 day, 0:00:00", "1 day, 0:00:00", "24:00:00"],
        360000: ["4 days, 4:00:00", "4 days, 4:00:00", "100:00:00"],
        -1: ["-1 day, 23:59:59", "-1 day, 23:59:59", "-1:59:59"],
        -86401: ["-2 days, 23:59:59", "-2 days, 23:59:59", "-25:59:59"],
    },
    "double": {
        0.0: ["0:00:00", "00:00:00", "00:00:00"],
        0.5: ["0:00:00", "0:00:00", "00:00:00"],
        -0.5: ["0:00:00", "0:00:00", "00:00:00"],
        65.9: ["0:01:05", "0:01:05", "00:01:05"],
        1e7: ["115 days, 17:46:40", "115 days, 17:46:40", "2777:46:40"],
        float("nan"): [None, None, "00:00:00"],
        float("inf"): [None, None, "00:00:00"],
    },
    "decimal(12,2)": {
        Decimal("0.00"): ["0:00:00", "00:00:00", "00:00:00"],
        Decimal("65.90"): ["0:01:05", "0:01:05", "00:01:05"],
    },
    "string": {
        None: ["00:00:00", "00:00:00", "00:00:00"],
        "0": ["0:00:00", "0:00:00", "00:00:00"],
        " 7 ": ["0:00:07", "0:00:07", "00:00:07"],
        "": [None, "00:00:00", "00:00:00"],
        " ": [None, None, "00:00:00"],
        "12.9": [None, None, "00:00:12"],
        "1e3": [None, None, "00:16:40"],
        "1d": [None, None, "00:00:00"],
        "NaN": [None, None, "00:00:00"],
        "inf": [None, None, "00:00:00"],
        "9223372036854775808": [None, None, "00:00:00"],
    },
}


@pytest.mark.parametrize("kind", DURATION_VECTORS)
def test_duration_formats_match_vectors(spark, kind):
    vectors = DURATION_VECTORS[kind]
    assert apply(spark, all_formats, kind, vectors) == list(vectors.values())


def test_strict_format_raises_on_unparseable_duration(spark):
    with pytest.raises(SparkRuntimeException, match="unreadable call duration: 12.9"):
        create_df(spark, "value string", [("12.9",)]).select(
            durations.duration_elapsed(F.col("value"))
        ).collect()


@few_examples
@given(batches(st.integers(-(10**13), 10**13)))
def test_duration_elapsed_matches_timedelta_str(spark, values):
    assert apply(spark, durations.duration_elapsed, "bigint", values) == [
        str(timedelta(seconds=n)) for n in values
    ]


@few_examples
@given(batches(st.integers(-(2**63), 2**63 - 1)))
def test_formatted_durations_round_trip(spark, values):
    values = [-(2**63), 2**63 - 1, *values]
    parsed = apply(
        spark,
        lambda n: F.transform(all_formats(n), durations.read_duration),
        "bigint",
        values,
    )
    assert parsed == [[n] * 3 for n in values]


def test_read_duration_returns_null_for_invalid_input(spark):
    invalid_values = [
        "",
        "65",
        "1:05",
        "0:60:00",
        "a:00:00",
        "1 week, 0:00:00",
        "9" * 30 + ":00:00",
        None,
    ]
    assert apply(spark, durations.read_duration, "string", invalid_values) == [
        None
    ] * len(invalid_values)


def test_ticket_id_is_coalesced_before_cleaning(spark):
    vectors = {
        ("TK1", "U1"): "TK1",
        (None, "U1"): "U1",
        (None, None): "",
        ("", "U1"): "",
        ("123456789", "U1"): "123456789",
        ("1234567890", "U1"): "",
        (None, "1700000000.1"): "1700000000.1",
        (" 1234567890\n", "U1"): "",
        ("\t TK1\xa0", "U1"): "TK1",
        ("१२३४५६७८९०", "U1"): "",
    }
    ticket = text.clean_identifier(
        text.coalesce_ticket_id(F.col("ticket"), F.col("id"))
    )
    assert collect_rows(
        create_df(spark, "ticket string, id string", vectors).select(ticket)
    ) == list(zip(vectors.values()))


def test_numeric_ticket_coalesces_with_string_id(spark):
    df = create_df(spark, "ticket bigint, id string", [(7, "U1"), (None, "U2")])
    assert collect_rows(
        df.select(text.coalesce_ticket_id(F.col("ticket"), F.col("id")))
    ) == [("7",), ("U2",)]


def test_blank_long_numeric_matches_only_ascii_digits(spark):
    unchanged = ["123456789", "1234567890\n", " 1234567890", "१२३४५६७८९०", None]
    assert apply(
        spark, text.blank_long_numeric, "string", ["1234567890", *unchanged]
    ) == ["", *unchanged]


def test_strip_space_matches_python_strip(spark):
    values = [
        f"{chr(code)}a{chr(code)}b{chr(code) * 2}"
        for code in [*range(0x3100), 0xFEFF, 0x1F4DE]
    ]
    assert apply(spark, text.strip_space, "string", values) == [
        value.strip() for value in values
    ]


@few_examples
@given(batches(st.text("a/\\. é")))
def test_base_name_matches_posix_basename(spark, paths):
    assert apply(spark, text.base_name, "string", [None, *paths]) == [
        "",
        *map(posixpath.basename, paths),
    ]


@pytest.mark.parametrize("width", [1, 3])
@few_examples
@given(data=st.data())
def test_format_csv_record_matches_csv_writer(spark, width, data):
    rows = data.draw(
        batches(st.tuples(*[st.text('a ,"\r\n\\#é\0', max_size=4)] * width))
    )
    df = create_df(
        spark, ", ".join(f"`cell {index}` string" for index in range(width)), rows
    )
    expected = io.StringIO()
    csv.writer(expected).writerows(rows)
    records = collect_rows(df.select(text.format_csv_record(df.columns)))
    assert "".join(f"{record}\r\n" for (record,) in records) == expected.getvalue()


def test_blank_if_missing_distinguishes_numeric_and_string_zero(spark):
    def blank_zero(value):
        return text.blank_if_missing(value, blank_zero=True)

    assert apply(spark, text.blank_if_missing, "bigint", [None, 0, 5]) == ["", "0", "5"]
    assert apply(spark, blank_zero, "bigint", [None, 0, 5]) == ["", "", "5"]
    assert apply(spark, blank_zero, "string", [None, "0"]) == ["", "0"]


def test_call_type_label_maps_only_exact_matches(spark):
    unmapped = ["in", "OUT ", "TRANSFER", None]
    assert apply(spark, call_type_label, "string", ["IN", "OUT", *unmapped]) == [
        "INBOUND",
        "OUTBOUND",
        *unmapped,
    ]


@few_examples
@given(batches(st.datetimes()))
def test_timestamp_format_floor_and_parse_ignore_time_zone(strained, timestamps):
    def apply_time_functions(timestamp):
        formatted = times.timestamp_text(timestamp)
        return F.struct(
            formatted,
            times.format_timestamp(timestamp),
            times.date_key(times.to_calendar_date(timestamp)),
            times.floor_time(timestamp, times.HOUR),
            times.parse_timestamp(formatted),
        )

    timestamps = [datetime(2024, 3, 10, 2, 30, 0, 120000), *timestamps]
    assert [
        tuple(row.values())
        for row in apply(strained, apply_time_functions, "timestamp_ntz", timestamps)
    ] == [
        (
            str(ts),
            str(ts)[:19],
            str(ts.date()).replace("-", ""),
            ts.replace(minute=0, second=0, microsecond=0),
            ts,
        )
        for ts in timestamps
    ]


def test_format_timestamp_accepts_strings_and_dates(spark):
    assert apply(spark, times.format_timestamp, "string", ["15.01.2024", None]) == [
        "15.01.2024",
        "",
    ]
    assert apply(spark, times.format_timestamp, "date", [date(2024, 1, 15)]) == [
        "2024-01-15 00:00:00"
    ]


def test_report_window_handles_leap_day(spark):
    [window] = apply(
        spark, lambda as_of: times.report_window(as_of, 1), "date", [date(2024, 3, 1)]
    )
    assert list(window.values()) == [
        date(2024, 2, 29),
        datetime(2024, 2, 29),
        datetime(2024, 3, 1),
    ]


def test_timestamp_ntz_literal_rejects_timezone_aware_datetime():
    with pytest.raises(ValueError, match="without a zone"):
        times.timestamp_ntz_literal(datetime(2024, 1, 15, tzinfo=UTC))
