"""Source systems use the minimum or maximum date as a sentinel for "unknown". These calls must be processed normally."""

from datetime import datetime

import pytest

from ringledger.catalog import STREAMS
from ringledger.plans.exports.backfill import (
    merchant_manifest_backfill,
    prior_day_manifest_backfill,
)
from ringledger.plans.exports.increments import intraday_manifest_increments
from ringledger.plans.exports.ordered_files import ordered_daily_files
from tests.support import collect_rows, write_tables

FIRST = "0001-01-01 00:00:00"
LAST = "9999-12-31 23:59:59"
QUARTER_HOUR_TIMESTAMPS = [
    "0000-12-31 23:15:00",
    "0000-12-31 23:30:00",
    "0000-12-31 23:45:00",
    FIRST,
]
QUARTER_HOUR_TIMESTAMPS += [
    f"9999-12-31 23:{minute:02d}:00" for minute in (0, 15, 30, 45)
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    start_times = (datetime.min, datetime.max)
    base_call = {"calltype": "OUT", "callduration": 5, "phonenumber": "1"}
    calls = [
        {**base_call, "accountcode": account, "callstartdate": start}
        for start in start_times
        for account in "AB"
    ]
    recordings = [("A", "a", start) for start in start_times]
    return write_tables(
        tmp_path_factory.mktemp("ends"), {"calls": calls, "recordings": recordings}
    )


@pytest.mark.parametrize(
    "job, column, expected",
    [
        (prior_day_manifest_backfill, "CREATED", [FIRST, LAST]),
        (merchant_manifest_backfill, "ftpPath", ["00010101", "99991231"]),
        (intraday_manifest_increments, "run_at", ["0001-01-01 06:00:00", LAST]),
        (ordered_daily_files, "report_day", ["0001-01-01", "9999-12-31"]),
        (STREAMS["stream_same_day_manifest"], "CREATED", [FIRST, f"{LAST}.999999"]),
        (
            STREAMS["stream_unrecorded_call_alerts"],
            "callstartdate",
            [FIRST, f"{LAST}.999999"],
        ),
        (STREAMS["stream_contact_sessions"], "first_start", [FIRST, f"{LAST}.999999"]),
        (STREAMS["stream_campaign_traffic"], "window_start", QUARTER_HOUR_TIMESTAMPS),
    ],
)
def test_calls_with_sentinel_dates_are_included(spark, data_dir, job, column, expected):
    assert (
        sorted(
            value
            for (value,) in collect_rows(
                job(spark, data_dir).selectExpr(f"string({column})")
            )
        )
        == expected
    )
