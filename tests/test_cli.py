from datetime import date, datetime, time

import pytest

from ringledger.cli import build_parser, main
from ringledger.plans.exports.expected_sql import PRIOR_DAY_MANIFEST_SQL
from tests.support import assert_same_rows, read_delivery, run_sql, list_visible_paths

pytestmark = pytest.mark.usefixtures("spark")


def test_snapshot_export_unarchive_round_trip(awkward_dir, tmp_path, capsys):
    main(
        f"snapshot --source {awkward_dir} --day 2024-01-15 --out {tmp_path}/snapshot".split()
    )
    main(
        f"""export prior_day --source {awkward_dir} --snapshot {tmp_path}/snapshot --as-of 2024-01-16
            --run-time 04:36:09 --vendor ACME --prefix calls --single-file --out {tmp_path}/outbox""".split()
    )
    expected = run_sql(awkward_dir, PRIOR_DAY_MANIFEST_SQL)
    path = "outbox/calls_20240115_043609.csv"
    assert capsys.readouterr().out == f"{tmp_path}/{path}\t{len(expected)}\n"
    assert_same_rows(read_delivery(tmp_path / path)[1], expected)

    main(f"unarchive {tmp_path}/outbox --out {tmp_path}/table".split())
    assert run_sql(
        awkward_dir, f"SELECT count(*) FROM '{tmp_path}/table/*.parquet'"
    ) == [(len(expected),)]


@pytest.mark.parametrize(
    "command, first_output",
    [
        (
            "daily --vendor V --as-of 2024-01-16 --run-time 01:00 --source",
            "merchant_20240116_010000.csv",
        ),
        (
            "backfill same_day --vendor V --days 2024-01-14 2024-01-15 --source",
            "same_day_20240114_",
        ),
        (
            "increments --until 2024-01-01T12:00 --source",
            "increment_20240101_060000.csv",
        ),
        ("supplements --source", "supplement_20240101_"),
        ("daily-files --source", "recordings_20240101_"),
        ("extract --as-of 2024-01-15 --source", "part-"),
        ("search --between 2024-01-08 2024-01-16 --call-types IN --source", "part-"),
        ("screen --source", "accepted"),
        ("merge --source", "load="),
        ("report recording_coverage --data", "part-"),
        ("stream stream_merchant_assignment --data", "assignments"),
    ],
)
def test_command_writes_its_output(awkward_dir, tmp_path, command, first_output):
    main([*command.split(), awkward_dir, "--out", str(tmp_path / "out [1]")])
    assert list_visible_paths(tmp_path / "out [1]")[0].name.startswith(first_output)


@pytest.mark.parametrize(
    "command, error",
    [
        (
            "backfill same_day --vendor V --days 2024-01-16 2024-01-15 --source",
            ValueError,
        ),
        ("stream stream_contact_sessions --data", FileNotFoundError),
    ],
)
def test_invalid_arguments_raise_error(tmp_path, command, error):
    with pytest.raises(error):
        main(
            [
                *command.split(),
                str(tmp_path / "missing"),
                "--out",
                str(tmp_path / "out"),
            ]
        )


def test_date_and_time_default_to_same_timestamp():
    args = build_parser(datetime(2024, 1, 16, 23, 59, 59)).parse_args(
        "daily --source a --vendor V --out b".split()
    )
    assert (args.as_of, args.run_time) == (date(2024, 1, 16), time(23, 59, 59))
