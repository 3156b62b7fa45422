"""Tests for each exact audit and report, using small boundary-case inputs and hand-computed expected results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from functools import partial

import pytest

from ringledger.catalog import REPORTS
from ringledger.schemas import MANIFEST_TABLES, SCHEMAS
from tests.support import assert_same_rows, collect_rows, write_tables

day = partial(date, 2024, 1)
at = partial(datetime, 2024, 1)

NOON = at(1, 12)
SUCCESS_OUTCOME_ROWS = [
    (1, "SUCCESS", "Paid"),
    (1, "SUCCESS", "Paid"),
    (2, "success", "Typo"),
]


def call(
    account=None,
    start=NOON,
    kind="OUT",
    seconds=None,
    phone=None,
    agent=None,
    campaign=None,
    outcome=None,
    id=None,
):
    return id, account, kind, seconds, phone, start, agent, campaign, outcome, None


def make_call_feed_row(feed_id, id, start="2024-01-01 12:00:00", **call_fields):
    return feed_id, at(2, feed_id), *call(id=id, start=start, **call_fields)


def sent(delivery_id, account, created_at, seconds=None):
    return (
        delivery_id,
        account,
        "a.wav",
        None,
        "OUTBOUND",
        seconds,
        "",
        created_at,
        None,
        "",
        None,
        "",
    )


EXAMPLES = {
    "manifest_exclusion_funnel": (
        {
            "calls": [
                call(start=None),
                call("A", kind="in"),
                call(),
                call("B"),
                call("A", at(1, 23, 59, 59)),
            ]
            + [call("")] * 2,
            "recordings": [("A", "a", at(2, 0)), ("", "b", NOON), ("", "b", NOON)],
        },
        [
            (None, "no_start", 1),
            (day(1), "other_type", 1),
            (day(1), "no_accountcode", 1),
        ]
        + [
            (day(1), "never_recorded", 1),
            (day(1), "not_same_day", 1),
            (day(1), "listed", 2),
        ],
    ),
    "orphan_recordings": (
        {
            "calls": [call("A"), call("A", at(3, 12)), call("B", None)],
            "recordings": [
                (None, "n", None),
                ("A", "u", None),
                ("", "e", NOON),
                ("A", "tie", at(2, 12)),
            ]
            + [("B", "b", NOON), ("A", "matched", at(1, 0))],
        },
        [
            (None, "n", None, "no_accountcode", None),
            ("A", "u", None, "no_eventdate", None),
            ("", "e", NOON, "unknown_account", None),
            ("A", "tie", at(2, 12), "not_same_day", NOON),
            ("B", "b", NOON, "not_same_day", None),
        ],
    ),
    "recording_coverage": (
        {
            "calls": [
                call("A", seconds=5),
                call("B", at(7, 0), seconds=5),
                call("C", at(8, 0), seconds=5),
            ]
            + [call("A", at(8, 0), seconds=0)],
            "recordings": [
                ("A", "a.wav", None),
                ("A", "a.wav", None),
                ("B", "folder/", NOON),
                ("C", "", NOON),
            ],
        },
        [
            (None, day(1), 1, 1, 1.0, 1.0),
            (None, day(7), 1, 0, 0.0, 0.5),
            (None, day(8), 1, 0, 0.0, 0.0),
        ],
    ),
    "recorder_outages": (
        {
            "calls": [
                call("silent", at(1, hour), seconds=1, campaign=1)
                for hour in (1, 2, 3, 3, 4, 5, 6)
            ]
            + [call("heard", at(1, 4), seconds=1, campaign=1)]
            + [
                call("silent", start, seconds=1, campaign=2)
                for start in (at(1, 23), at(2, 0), at(2, 1))
            ],
            "recordings": [("heard", None, None)],
        },
        [(1, at(1, 1), at(1, 3), 3, at(1, 4)), (2, at(1, 23), at(2, 1), 3, None)],
    ),
    "recording_lag_distribution": (
        {
            "calls": [call("A", at(1, 23)), call("A", at(1, 23)), call("A", at(1, 22))],
            "recordings": [
                ("A", "a", logged_at)
                for logged_at in (
                    at(1, 23),
                    at(1, 23, 0, 1, 999_999),
                    at(2, 0),
                    at(1, 21),
                )
            ],
        },
        [(day(1), 3, 1, 3600, 3600, 3600, 1)],
    ),
    "history_fanout_audit": (
        {
            "calls": [
                call("A", phone=""),
                call("B", phone="1"),
                call("C", phone="2"),
                call("C"),
            ],
            "recordings": [(account, "a", NOON) for account in "AABC"],
            "phone_history": [(0, phone) for phone in ["", "", *"11112", None, None]],
        },
        [("", 2, 2, 2, 0.4), ("1", 1, 4, 3, 0.6)],
    ),
    "merchant_conflicts": (
        {
            "merchant_history": [
                (0, "A", None),
                (0, "A", "M"),
                (1, "A", ""),
                (1, "A", "N"),
                (10, "A", "Z"),
            ]
            + [(0, "B", None), (0, "B", None), (0, "C", "M"), (0, "vast", "Y")]
            + [
                (src, "vast", "X")
                for src in range(10)
                for _ in range(80 if src else 79)
            ]
        },
        [
            ("A", "M", 2, 4, True),
            ("A", "", 1, 4, True),
            ("A", "N", 1, 4, True),
            ("B", None, 2, 2, False),
        ]
        + [("vast", "X", None, None, True), ("vast", "Y", 80**9, None, True)],
    ),
    "ticket_id_provenance": (
        {
            "calls": [
                call("A", phone="1", id="U"),
                call("A", phone="2", id=" 1234567890\x1c"),
                call("A"),
            ]
            + [call("A", id="123456789"), call("A", at(2, 0))],
            "recordings": [("A", "a", NOON), ("A", "b", NOON)],
            "crm_tickets": [("1", "TK"), ("1", ""), ("2", None)],
        },
        [(day(1), "crm", "empty", 1), (day(1), "call", "numeric", 1)]
        + [(day(1), "none", "empty", 1), (day(1), "call", "kept", 1)],
    ),
    "file_name_collisions": (
        {
            "recordings": [
                ("A", "/x/a", NOON),
                ("A", "/x/a", NOON),
                (None, "a", NOON),
                ("B", "/y/a", at(2, 0)),
            ]
            + [
                ("C", "y\\a", NOON),
                ("D", "/x/", NOON),
                ("E", "/y/", NOON),
                ("F", "/z/A", NOON),
            ]
        },
        [(day(1), "a", 2, 1, "/x/a", "a")],
    ),
    "ambiguous_crm_tickets": (
        {
            "crm_tickets": [
                ("1", None),
                ("1", ""),
                ("1", ""),
                ("2", "T"),
                ("2", "T"),
                (None, "a"),
                (None, "b"),
            ]
            + [("3", "T"), ("3", "T ")],
            "calls": [call(phone="1", start=None), call(phone="1", kind="CONF")],
        },
        [("1", 3, 2, "", "", 1), ("3", 2, 2, "T", "T ", 0)],
    ),
    "dimension_integrity": (
        {
            "agents": [(1, "Kim"), (1, "Kim"), (None, "Lee"), (None, "Lee")],
            "dispositions": [(3, "RETRY", "Busy")],
            "calls": [call(campaign=7, outcome=3), call(campaign=7, start=None)],
        },
        [
            ("agents", 1, "repeated", 2, 0, None, None),
            ("campaigns", 7, "missing", 0, 2, NOON, NOON),
        ],
    ),
    "source_column_profile": (
        {"agents": [(1, ""), (1, None), (None, "é🙂"), (2, "")]},
        [("agents", "id", 4, 1, 0, 2, 2, None), ("agents", "name", 4, 1, 2, 2, 2, 2)]
        + [
            (role, name, 0, 0, 0, 0, 0, None)
            for role in MANIFEST_TABLES
            for name in SCHEMAS[role].names
            if role != "agents"
        ],
    ),
    "phone_format_mismatches": (
        {
            "calls": [
                call(phone="9000000001"),
                call(phone="9000000001"),
                call(phone="123456789"),
            ],
            "phone_history": [
                (0, phone)
                for phone in ("09000000001", "9000000001", "90000-00001", "123-456789")
            ],
            "crm_tickets": [("+999 9000000001", "T")],
        },
        [
            ("9000000001", "phone_history", "9000000001", 2, 1, 2),
            ("9000000001", "crm_tickets", "9000000001", 1, 0, 2),
        ],
    ),
    "merchant_contact_summary": (
        {
            "merchant_history": [
                (0, "A", None),
                (1, "A", "N"),
                (1, "A", "M"),
                (2, "A", "B"),
            ]
            + [(0, "E", ""), (1, "E", "M")],
            "calls": [
                call("A", seconds=-5, phone="", outcome=1),
                call("A", at(2, 0), seconds=7, phone="1", outcome=9),
            ]
            + [call("A", at(2, 0), phone="1"), call("A", None), call("E")],
        },
        [("M", 3, 1, 7, NOON, at(2, 0), 9)],
    ),
    "merchant_phone_clusters": (
        {
            "merchant_history": [(0, account, f"M{account}") for account in "ABCD"],
            "calls": [
                call(account, phone=phone)
                for account, phone in ("C1", "B1", "B2", "A2", "D3")
            ],
        },
        [
            ("MA", "MA", 3, 2),
            ("MB", "MA", 3, 2),
            ("MC", "MA", 3, 2),
            ("MD", "MD", 1, 1),
        ],
    ),
    "caller_language_profile": (
        {
            "phone_history": [
                (4, "1"),
                (4, "1"),
                (2, "1"),
                (2, "1"),
                (0, "1"),
                (0, "2"),
                (0, ""),
            ],
            "calls": [
                call(kind="IN", phone="1"),
                call(kind="IN", phone="1", start=None),
            ]
            + [call(phone="2"), call(kind="IN", phone="")],
        },
        [("1", 5, 3, 2, 0.4, 2)],
    ),
    "repeat_call_rate": (
        {
            "calls": [
                call(kind="IN", phone="1"),
                call(kind="IN", phone="1"),
                call(None, at(4, 12), "IN", phone="1"),
            ]
            + [
                call(kind="IN", phone="2"),
                call(None, at(4, 12, 0, 0, 1), "IN", phone="2"),
            ]
            + [
                call(kind="IN", phone="2", campaign=1),
                call(None, at(2, 0), phone="2"),
                call(kind="IN", phone=""),
            ]
        },
        [(None, day(1), 2, 1, 0.5), (None, day(4), 2, 0, 0.0), (1, day(1), 1, 0, 0.0)],
    ),
    "missed_call_callbacks": (
        {
            "calls": [call(kind="IN", phone=phone) for phone in "112"]
            + [
                call(kind="IN", phone="3", agent=1),
                call(phone="1", agent=1),
                call(None, at(2, 12, 0, 0, 1), phone="2"),
            ]
            + [call(None, at(2, 12), phone="1", agent=agent) for agent in (None, 8, 7)]
        },
        [("1", NOON, at(2, 12), 86_400, 7), ("2", NOON, None, None, None)],
    ),
    "dial_attempts_to_success": (
        {
            "dispositions": SUCCESS_OUTCOME_ROWS,
            "calls": [
                call(None, at(1, hour), phone=phone, campaign=1, outcome=outcome)
                for phone, hour, outcome in [
                    ("1", 1, 2),
                    ("1", 2, None),
                    ("1", 2, 1),
                    ("1", 3, 1),
                ]
                + [("2", hour, 2) for hour in (1, 2, 3)]
            ],
        },
        [(1, 1, 2, 0, 0.0, 0.0), (1, 2, 2, 1, 0.5, 0.5), (1, 3, 1, 0, 0.0, 0.5)],
    ),
    "contact_frequency_breaches": (
        {
            "calls": [
                call(None, start, phone="1")
                for start in (NOON, at(1, 13), at(1, 13), at(1, 14), at(2, 12))
            ]
            + [
                call(None, start, phone="2")
                for start in (at(1, 12, 0, 0, 1), at(1, 13), at(1, 14))
            ]
            + [call(None, start, phone="2") for start in (at(2, 1), at(2, 12))]
        },
        [("2", day(2), 2, 5, at(2, 1))],
    ),
    "agent_daily_scorecard": (
        {
            "agents": [(1, "Lee"), (1, "Kim"), (1, None)],
            "dispositions": SUCCESS_OUTCOME_ROWS,
            "recordings": [("A", "a", NOON), ("A", "b", NOON), ("B", "b", at(2, 0))],
            "calls": [
                call("A", seconds=10, agent=1, outcome=1),
                call("B", kind="IN", seconds=0, agent=1),
            ]
            + [
                call(kind="CONF", agent=2, outcome=1),
                call(seconds=-1, agent=3, outcome=2),
            ],
        },
        [
            (day(1), 1, "Kim", 2, 1, 1, 10, 10.0, 1, 1, 1),
            (day(1), 2, None, 1, 0, 0, 0, None, 1, 0, 1),
            (day(1), 3, None, 1, 0, 1, 0, None, 0, 0, 3),
        ],
    ),
    "agent_occupancy": (
        {
            "calls": [
                call(None, start, seconds=seconds, agent=1)
                for start, seconds in [
                    (at(1, 20, 0, 0, 900_000), 2400),
                    (at(1, 20, 30), 1800),
                    (at(1, 20, 40), 60),
                ]
                + [(at(1, 22), 14_400), (at(1, 21), 14_401), (at(1, 1), 0)]
            ]
        },
        [(1, day(1), 18_000, 21_600, 3_600, 5 / 6)],
    ),
    "campaign_disposition_mix": (
        {
            "campaigns": [(1, "b"), (1, "a"), (1, None)],
            "dispositions": [(1, None, "A"), (1, "RETRY", None), (1, "RETRY", "Z")],
            "calls": [call(campaign=1, outcome=1), call(campaign=1), call(), call()],
        },
        [
            (1, 1, "a", "RETRY", "Z", 1, 0.5, 2.0),
            (1, None, "a", None, None, 1, 0.5, 2 / 3),
        ]
        + [(None, None, None, None, None, 2, 1.0, 4 / 3)],
    ),
    "call_volume_rollup": (
        {
            "calls": [
                call(seconds=5, phone="1", campaign=1),
                call(seconds=-2, phone="1"),
            ]
            + [call(start=None, kind="in", phone="")]
        },
        [(0, None, None, None, None, 3, 5, 1)]
        + [(1, day(1), None, None, None, 2, 5, 1), (1, None, None, None, None, 1, 0, 0)]
        + [(2, day(1), "OUTBOUND", None, None, 2, 5, 1)]
        + [(depth, None, "in", None, None, 1, 0, 0) for depth in (2, 3, 4)]
        + [(depth, day(1), "OUTBOUND", 1, None, 1, 5, 1) for depth in (3, 4)]
        + [(depth, day(1), "OUTBOUND", None, None, 1, 0, 1) for depth in (3, 4)],
    ),
    "peak_concurrent_calls": (
        {
            "calls": [
                call(None, at(1, 23, 30), seconds=5_400),
                call(None, at(1, 23, 30), seconds=5_400),
            ]
            + [
                call(None, at(1, 23, 20), seconds=600),
                call(None, at(1, 23, 40), seconds=1),
                call(seconds=14_401),
            ]
        },
        [(at(1, 23), 2, at(1, 23, 40)), (at(2, 0), 1, at(2, 0))],
    ),
    "transfer_flows": (
        {
            "dispositions": SUCCESS_OUTCOME_ROWS,
            "calls": [
                call("A", campaign=2),
                call("A", campaign=1),
                call("B", kind="TRANSFER", campaign=3),
            ]
            + [
                call("A", at(1, 13), "TRANSFER", campaign=campaign, outcome=campaign)
                for campaign in (1, 1, 2)
            ],
        },
        [(1, 1, 1, 1, 0.5), (1, 2, 1, 0, 0.5)],
    ),
    "campaign_volume_anomalies": (
        {
            "calls": [call(campaign=1)] * 5
            + [call(None, at(8, 0), campaign=2)] * 4
            + [call(None, at(2, 0), campaign=1)]
        },
        [
            (1, day(1), 5, 0.0, "surge"),
            (1, day(8), 0, 5.0, "drop"),
            (1, day(2), 1, None, "normal"),
        ]
        + [
            (2, day(1), 0, 4.0, "normal"),
            (2, day(8), 4, 0.0, "normal"),
            (2, day(2), 0, None, "normal"),
        ],
    ),
    "deduplicated_calls": (
        {
            "calls": [
                call("A", id="U"),
                call("C", seconds=1, id="U"),
                call("B", agent=1, id="U"),
                call(id="u"),
            ]
            + [call("A", id=""), call("A", id=""), call("B", id=""), call("A")]
        },
        [
            (*call("B", agent=1, id="U"), 3),
            (*call(id="u"), 1),
            (*call("A", id=""), 2),
            (*call("B", id=""), 1),
        ]
        + [(*call("A"), 1)],
    ),
    "manifest_restatement": (
        {
            "calls": [call("A", id="U"), call("A", id="U"), call("A", id="V")],
            "call_feed": [
                make_call_feed_row(1, "U", account="A", outcome=5),
                make_call_feed_row(2, "U", account="A"),
            ]
            + [
                make_call_feed_row(3, "U", "soon"),
                make_call_feed_row(4, "V", "2024-01-02T00:00:00", account="A"),
            ],
            "recordings": [("A", "a", NOON), ("A", "b", NOON), ("A", "c", at(2, 0))],
        },
        [(day(1), 6, 2, 0, 4), (day(2), 0, 1, 1, 0)],
    ),
    "one_row_per_recording_manifest": (
        {
            "calls": [
                call("A", id="V"),
                call("A", phone="1", agent=1, id="U"),
                call("A"),
            ]
            + [call("A", at(1, 13), id="W")],
            "recordings": [
                ("A", "a", NOON),
                ("A", "a", NOON),
                ("A", "early", at(1, 11)),
                ("A", None, at(3, 0)),
            ],
            "agents": [(1, "Lee"), (1, "Kim")],
            "phone_history": [(0, "1"), (1, "1"), (0, None)],
            "merchant_history": [(0, "A", None), (1, "A", ""), (1, "A", "M")],
        },
        [
            ("A", "a", NOON, "U", NOON, "1", "Kim", True, ""),
            ("A", None, at(3, 0), "W", at(1, 13), None, None, False, ""),
        ],
    ),
    "text_duration_formats": (
        {
            "call_feed": [
                make_call_feed_row(feed_id, "U", seconds=text)
                for feed_id, text in enumerate(
                    [None, "", " -1 ", "12.9", "360000", "1d"]
                )
            ]
        },
        [
            (0, 0, "00:00:00", "00:00:00", "00:00:00"),
            (1, 0, "00:00:00", None, "00:00:00"),
            (2, -1, "-1:59:59", "-1 day, 23:59:59", "-1 day, 23:59:59"),
            (3, 12, "00:00:12", None, None),
            (4, 360_000, "100:00:00", "4 days, 4:00:00", "4 days, 4:00:00"),
            (5, 0, "00:00:00", None, None),
        ],
    ),
    "call_correction_history": (
        {
            "calls": [call("A", seconds=7, id="U"), call(id="U")],
            "call_feed": [
                make_call_feed_row(1, "U", account="A", seconds="7.9"),
                make_call_feed_row(3, "U", "soon"),
            ]
            + [make_call_feed_row(2, "U", account="A", outcome=4)] * 2,
        },
        [
            ("U", 1, None, None, at(2, 2), "", *call("A", seconds=7)[1:]),
            (
                "U",
                2,
                2,
                at(2, 2),
                None,
                "callduration,dispoid",
                *call("A", seconds=0, outcome=4)[1:],
            ),
        ],
    ),
    "call_leg_timeline": (
        {
            "calls": [
                call("A", seconds=90, id="U"),
                call("A", id="U"),
                call("A", at(1, 12, 1, 0, 5)),
                call("A", None),
            ],
            "recordings": [("A", "a", NOON), ("A", "a", NOON), (None, "b", NOON)],
        },
        [
            ("A", 1, "leg", NOON, "U", "OUT", 90, *[None] * 6),
            ("A", 2, "recording", NOON, *[None] * 7, "a", None),
            ("A", 3, "leg", at(1, 12, 1, 0, 5), None, "OUT", *[None] * 6, -30),
            ("A", 4, "leg", None, None, "OUT", *[None] * 7),
        ],
    ),
    "delivery_reconciliation": (
        {
            "calls": [
                call("A", at(day_of_month, 12, 0, 0, 500), seconds=0)
                for day_of_month in (1, 2, 2, 3)
            ],
            "recordings": [
                ("A", "/x/a.wav", at(day_of_month, 13)) for day_of_month in (1, 2, 3)
            ],
            "deliveries": [
                (10, day(1), None),
                (11, day(1), None),
                (12, day(2), None),
                (13, day(4), None),
            ],
            "delivered_records": [
                sent(10, "old", NOON),
                sent(11, "A", NOON),
                sent(99, "A", at(3, 12)),
            ]
            + [sent(12, "A", at(2, 12)), sent(12, "A", at(2, 12), seconds=1)],
        },
        [(day(1), 11, 1, 1, 0, 0, "fresh"), (day(2), 12, 2, 2, 1, 1, "stale")]
        + [
            (day(3), None, 0, 1, 1, 0, "undelivered"),
            (day(4), 13, 0, 0, 0, 0, "fresh"),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the report jobs concurrently, since a single small job leaves most cores idle."""
    data_dirs = {
        name: write_tables(tmp_path_factory.mktemp(name), tables)
        for name, (tables, _) in EXAMPLES.items()
    }
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(
                lambda report_name: collect_rows(
                    REPORTS[report_name](spark, data_dirs[report_name])
                ),
                name,
            )
            for name in EXAMPLES
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_report_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name][1])
