"""Test the exact output of the three manifests on a dataset small enough to verify by hand."""

from datetime import date, datetime, time
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ringledger.functions.times import Period
from ringledger.plans.exports.manifests import MANIFESTS, MERCHANT, PRIOR_DAY, SAME_DAY
from ringledger.schemas import BIGINT, HISTORY_TABLE_COUNTS
from ringledger.sources.tables import DataFrameSource, ParquetSource
from tests.support import assert_same_rows, create_df, get_query_plan, collect_rows

DAY = date(2024, 1, 15)


def at(time_of_day, day=15):
    return datetime.fromisoformat(f"2024-01-{day} {time_of_day}")


TABLES = {
    "calls": [
        ("1700000000.1", "A1", "IN", 65, "9000000001", at("00:00"), 1, 1, 1, "1800100"),
        ("1700000002", "A2", "OUT", 0, "9000000002", at("09:30:00.12"), 9, 9, 9, None),
        ("U3", "A3", "OUT", 90061, "9000000003", at("12:00"), 2, 1, 1, "1800100"),
        ("U4", "A4", "TRANSFER", None, "9000000004", at("13:00"), 2, 1, 1, "1800100"),
        ("U5", "A5", None, 5, "9000000005", at("14:00"), 2, 1, 1, "1800100"),
        ("U6", "A6", "OUT", 60, "9000000006", at("23:59"), 2, 1, 1, "1800100"),
        ("U7", "A7", "OUT", None, None, at("08:00"), 2, 1, 1, "1800100"),
        ("U8", "A8", "OUT", 5, "9000000008", at("16:00"), 2, 1, 1, "1800100"),
    ],
    "recordings": [
        ("A1", "/r/a1.wav", at("00:00")),
        ("A2", "a2.wav", at("09:31")),
        ("A3", "/r/a3-1.wav", at("12:01")),
        ("A3", "/r/a3-2.wav", at("12:02")),
        ("A4", "/r/a4.wav", at("13:01")),
        ("A5", "/r/a5.wav", at("14:01")),
        ("A6", "/r/a6.wav", at("00:00", day=16)),
        ("A7", "/r/", at("08:01")),
        ("A9", "/r/a9.wav", at("17:00")),
    ],
    "agents": [(1, 'Doe, "J"'), (2, "Kim")],
    "campaigns": [(1, "Help")],
    "dispositions": [(1, "SUCCESS", "Done")],
    "crm_tickets": [
        ("9000000001", "TK2"),
        ("9000000001", "TK1"),
        ("9000000003", "5000000000"),
        (None, "TK9"),
    ],
    "phone_history": [(0, "9000000001"), (6, "9000000001"), (3, None)],
    "merchant_history": [
        (0, "A2", None),
        (1, "A2", "M1"),
        (9, "A2", "M9a"),
        (9, "A2", "M9b"),
        (0, "A4", ""),
        (4, "A4", "M4"),
        (9, "A7", "M9c"),
    ],
}


def read_expected_lines(name):
    return (
        Path(__file__)
        .with_name("expected")
        .joinpath(f"{name}.csv")
        .read_text()
        .splitlines()
    )


@pytest.fixture(scope="module")
def frames(spark):
    return {role: create_df(spark, role, rows) for role, rows in TABLES.items()}


@pytest.mark.parametrize(
    "manifest, role", [(SAME_DAY, "phone_history"), (MERCHANT, "merchant_history")]
)
def test_history_can_be_split_across_tables(frames, manifest, role):
    history_dfs = [
        frames[role].filter(F.col("src") == src).drop("src")
        for src in range(HISTORY_TABLE_COUNTS[role])
    ]
    split_source = DataFrameSource({**frames, role: history_dfs})
    assert_same_rows(
        collect_rows(manifest.records(split_source, "V")),
        collect_rows(manifest.records(DataFrameSource(frames), "V")),
    )


def test_history_supports_additional_tables(spark, frames):
    history_dfs = [
        create_df(spark, "accountcode string, merchantid string", rows)
        for rows in [[]] * 11 + [[("A7", "M11")]]
    ]
    records = MERCHANT.records(
        DataFrameSource({**frames, "merchant_history": history_dfs}), "V"
    )
    assert collect_rows(records.filter("key1 = 'A7'").select("merchantid")) == [
        ("M11",)
    ]


def test_source_supports_column_type_overrides(frames):
    retyped_tables = {
        "calls": frames["calls"].withColumn(
            "callduration", F.col("callduration") + 0.9
        ),
        "crm_tickets": frames["crm_tickets"].withColumn("ticketid", F.lit(42)),
    }
    source = DataFrameSource(
        {**frames, **retyped_tables},
        {"calls.callduration": DoubleType(), "crm_tickets.ticketid": BIGINT},
    )
    records = PRIOR_DAY.records(source, "V").filter("key1 = 'A1'")
    assert (
        collect_rows(records.select("ticketId", "callDuration"))
        == [("42", "00:01:05")] * 2
    )


@pytest.mark.parametrize("name", MANIFESTS)
def test_plan_pushes_down_date_filters_and_avoids_expensive_operators(
    spark, sample_dir, name
):
    plan = get_query_plan(
        MANIFESTS[name].records(
            ParquetSource(spark, sample_dir), "V", Period.of_days(DAY)
        )
    )
    for column in ("callstartdate", "eventdate"):
        assert f"GreaterThanOrEqual({column},2024-01-15T00:00)" in plan
        assert f"LessThan({column},2024-01-16T00:00)" in plan
    for forbidden_operator in ("Python", "NestedLoop", "Cartesian", "SinglePartition"):
        assert forbidden_operator not in plan
