import pytest

from ringledger.plans.ingest.erasure import erase_callers
from ringledger.sources.tables import ParquetSource, read_table
from tests.support import (
    assert_same_rows,
    create_df,
    collect_rows,
    stop_at_publication,
    write_tables,
)

# The phone numbers are synthetic.
ONE = "9000000001"
TWO = "9000000002"
OTHER = "9000000003"
CALLS = [
    ("A", f"0{ONE}"),
    ("A", TWO),
    ("A", OTHER),
    ("", ONE),
    ("B", None),
    ("B", None),
]
TABLES = {
    "calls": [
        {"accountcode": account, "phonenumber": phone} for account, phone in CALLS
    ],
    "call_feed": [{"feedid": 1, "accountcode": "F", "phonenumber": "90000-00001"}],
    "crm_tickets": [(ONE, "T1"), (ONE, "T1"), ("000000001", "T2")],
    "phone_history": [(0, f"+999 {TWO}"), (0, OTHER)],
    "recordings": [("A", "a.wav", None)] * 2
    + [("F", None, None), ("", "e.wav", None), ("B", "b.wav", None)],
    "merchant_history": [(0, "A", "M"), (0, None, "N")],
}


def test_erasure_recovers_from_crash_and_preserves_unrelated_rows(
    any_session, tmp_path
):
    source = ParquetSource(any_session, write_tables(tmp_path / "data", TABLES))
    output_dir = str(tmp_path / "erased")
    requests_df = create_df(
        any_session,
        "phonenumber string",
        zip([ONE, f"+1 {ONE}", TWO, "8000000000", "123", None]),
    )
    with stop_at_publication(0):
        erase_callers(source, requests_df, output_dir)
    for _ in range(2):
        audit_rows = collect_rows(erase_callers(source, requests_df, output_dir))
        assert_same_rows(
            audit_rows,
            [
                (ONE, 2, 1, 2, 0, 3, 1),
                (TWO, 1, 0, 0, 1, 2, 1),
                ("8000000000", 0, 0, 0, 0, 0, 0),
            ],
        )

    remaining = {
        table_name: read_table(any_session, output_dir, table_name)
        for table_name in TABLES
    }
    assert_same_rows(
        collect_rows(remaining.pop("calls").select("accountcode", "phonenumber")),
        [CALLS[2], *CALLS[4:]],
    )
    for table_name, n_erased in zip(remaining, [1, 2, 1, 3, 1]):
        assert_same_rows(
            collect_rows(remaining[table_name]), TABLES[table_name][n_erased:]
        )
    assert collect_rows(
        any_session.read.parquet(f"{output_dir}/erased_audio.parquet")
    ) == [("a.wav",)]
    with pytest.raises(FileExistsError, match="other requests"):
        erase_callers(source, requests_df.limit(1), output_dir)
