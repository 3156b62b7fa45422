"""A small edge-case dataset. All values, including the malformed text, are synthetic.

Values are sampled from short lists to produce duplicate keys, tied timestamps and gaps exactly at every threshold.
"""

import random
from datetime import datetime, timedelta

DAYS = [
    datetime(2024, 1, day) for day in (1, 8, 14, 15, 15, 15, 16, 16, 18, 22, 23)
] + [datetime(2024, 3, 10)]
CLOCK_SECONDS = [
    0,
    1,
    1800,
    3600,
    5400.000001,
    7200,
    9000,
    9000.12,
    9030,
    21600,
    34200,
    64800,
    84600,
    86399.999999,
]
DURATIONS = [
    0,
    0,
    1,
    9,
    30,
    65,
    1800,
    1800,
    3600,
    14400,
    14401,
    86400,
    90061,
    360000,
    -1,
    -86401,
]
NAMES = [
    "Kim",
    "kim",
    "",
    " pad ",
    'Doe, "J"',
    "a\nb",
    "a\r\nb",
    "end\r",
    "#1",
    "back\\slash",
    "Žöñ 📞",
    "\uffee",
    "\0",
]
PHONES = ["1100000000"] * 8 + [f"90000000{n:02d}" for n in range(12)]
PHONES += [
    "09000000001",
    "+9999000000002",
    "90000-00003",
    "9000000004 ",
    "withheld",
    "",
    "९०००००००००",
]
TICKETS = ["TK1", "TK2", "tk1", "", " ", "123456789", "1234567890"]
TICKETS += [" 1234567890\n", "\t TK3\xa0", "१२३४५६७८९०", "\x1cTK4\x85"]
FILES = [
    "a.wav",
    "b.wav",
    "A.wav",
    "",
    'q"1,2.wav',
    "line\r\nbreak.wav",
    "c:\\a\\b.wav",
    "é.wav",
    "e\u0301.wav",
]
TEXT_DURATIONS = [
    "0",
    "-0",
    "65",
    " 7 ",
    "\x0b7\x0c",
    "+7",
    "5.",
    ".5",
    "-0.5",
    "12.9",
    "1e3",
    "1E-2",
    "1e19",
    "1e999",
]
TEXT_DURATIONS += [
    "",
    " ",
    "NaN",
    "inf",
    "1d",
    "0x1p3",
    "1,200",
    "00:01:05",
    "७",
    "\xa07",
]
TEXT_DURATIONS += ["-86401", "9" * 13, "9" * 14]
INVALID_START_TIMES = [
    "",
    "pending",
    "2024-02-30 10:00:00",
    "0000-01-01 00:00:00",
    "2024-01-15",
    "2024-01-15 24:00:00",
]
INVALID_START_TIMES += [
    "2024-01-15 10:00:60",
    " 2024-01-15 10:00:00",
    "2024-01-15 10:00:00\n",
    "2024-01-15 10:00:00.1234567",
]


def generate_edge_case_tables(
    seed: int = 0, call_count: int = 700
) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    accounts = (
        ["busy"] * 12 + [f"ac{n}" for n in range(call_count // 8)] + ["", "AC1", "ac1 "]
    )
    call_ids = [f"1700000000.{n}" for n in range(call_count // 2)] + [
        "",
        " U1",
        "1700000002",
        "170000002",
    ] * 8

    def pick_or_null(values):
        return None if rng.random() < 0.06 else rng.choice(values)

    def random_timestamp():
        return rng.choice(DAYS) + timedelta(seconds=rng.choice(CLOCK_SECONDS))

    def make_call(duration, start_time):
        calltype = pick_or_null(
            ["OUT"] * 6 + ["IN"] * 4 + ["TRANSFER"] * 2 + ["in", "IN ", ""]
        )
        foreign_keys = (
            pick_or_null([1, 2, 3, 9, 2**40, None]),
            pick_or_null([1, 1, 2, 3, 9]),
            pick_or_null([1, 2, 2, 3, 3, 4, 5, 9, -1]),
        )
        return (
            pick_or_null(call_ids),
            pick_or_null(accounts),
            calltype,
            duration,
            pick_or_null(PHONES),
            start_time,
            *foreign_keys,
            pick_or_null(["0100", "0", ""]),
        )

    def with_duplicates(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
        return rows

    def random_path():
        return pick_or_null([rng.choice(["", "/r/", "/s/t/"]) + rng.choice(FILES)])

    calls = [
        make_call(pick_or_null(DURATIONS), pick_or_null([random_timestamp()]))
        for _ in range(call_count)
    ]
    recorded_calls = [
        row
        for row in calls
        if row[5] and not str(row[1]).endswith(("3", "5", "6", "8", "9"))
    ]
    lags = [0, 0.000001, 61.5, 7200, 7200.000001, -1, 86400]
    recordings = [
        (row[1], random_path(), row[5] + timedelta(seconds=rng.choice(lags)))
        for row in recorded_calls[::3]
    ]
    recordings += [
        (
            pick_or_null([*accounts[::4], "stray"]),
            random_path(),
            pick_or_null([random_timestamp()]),
        )
        for _ in range(call_count // 8)
    ]
    start_times = [
        random_timestamp().isoformat(rng.choice(" T")) for _ in range(40)
    ] + ["2024-01-15 02:30:00.12", *INVALID_START_TIMES]
    merchants = [f"M{n}" for n in range(call_count // 12)] + [
        "",
        "m1",
        None,
        None,
        None,
    ]
    return {
        "calls": with_duplicates(calls),
        "recordings": with_duplicates(recordings),
        "call_feed": with_duplicates(
            [
                (
                    3 * n,
                    random_timestamp(),
                    *make_call(pick_or_null(TEXT_DURATIONS), pick_or_null(start_times)),
                )
                for n in range(250)
            ]
        ),
        "agents": [
            (key, pick_or_null(NAMES)) for key in (1, 2, 2, 3, 2**40, 7, 7, None)
        ],
        "campaigns": [(key, pick_or_null(NAMES)) for key in (1, 2, 2, 3, None)],
        "dispositions": [
            (1, "SUCCESS", "Paid, in full"),
            (2, "RETRY", None),
            (2, "RETRY", "Rang out"),
            (3, None, "Bad line"),
            (-1, "FAILURE", "Wrong party"),
            (4, "FAILURE", "Shut"),
            (4, "SUCCESS", "Open"),
            (5, "success", "Done"),
            (None, "SUCCESS", "Draft"),
        ],
        "crm_tickets": with_duplicates(
            [(pick_or_null(PHONES[6:]), pick_or_null(TICKETS)) for _ in range(30)]
        ),
        "phone_history": with_duplicates(
            [(rng.randrange(7), pick_or_null(PHONES[6:])) for _ in range(30)]
        ),
        "merchant_history": with_duplicates(
            [
                (
                    rng.choice([0, 0, 3, 3, 4, 9, 10]),
                    pick_or_null(accounts[10:]),
                    pick_or_null(merchants),
                )
                for _ in range(call_count // 3)
            ]
        ),
        "deliveries": [
            (2**33 + n, day.date(), None)
            for n, day in enumerate([*DAYS[1:7], datetime(2024, 2, 1)])
        ],
        "delivered_records": with_duplicates(
            [
                (
                    2**33 + rng.randrange(9),
                    pick_or_null(accounts),
                    pick_or_null(FILES),
                    pick_or_null(TICKETS),
                    "INBOUND",
                    pick_or_null(DURATIONS),
                )
                + (
                    pick_or_null(PHONES),
                    pick_or_null([random_timestamp().replace(microsecond=0)]),
                    pick_or_null(NAMES),
                    None,
                    pick_or_null(NAMES),
                    "",
                )
                for _ in range(60)
            ]
        ),
    }
