"""Tests for the files that export jobs write to the outbox, including after interruptions and reruns."""

import shutil
from datetime import date, time

import pytest

from ringledger.functions.times import Period
from ringledger.plans.exports import expected_sql
from ringledger.plans.exports.ordered_files import publish_daily_files
from ringledger.sources.tables import ParquetSource
from tests.support import read_delivery, run_sql, list_visible_paths, write_tables

AS_OF = date(2024, 1, 16)


def read_records_by_filename(directory):
    return {path.name: read_delivery(path)[1] for path in list_visible_paths(directory)}


def recorded_calls(spark, directory, *start_times):
    calls = [
        {"accountcode": f"A{n}", "calltype": "OUT", "callstartdate": start}
        for n, start in enumerate(start_times)
    ]
    recordings = [(f"A{n}", "a.wav", start) for n, start in enumerate(start_times)]
    return ParquetSource(
        spark, write_tables(directory, {"calls": calls, "recordings": recordings})
    )


def test_daily_files_are_byte_exact_and_one_per_day(any_session, awkward_dir, tmp_path):
    source = ParquetSource(any_session, awkward_dir)
    [first_export] = publish_daily_files(
        source, str(tmp_path), "r", time(1), Period.of_days(AS_OF)
    )
    assert first_export.file_name == "r_20240116_010000.csv"
    publish_daily_files(source, str(tmp_path), "r", time(2))
    expected = {}
    for day, _, record in sorted(
        run_sql(awkward_dir, expected_sql.ORDERED_DAILY_FILES_SQL)
    ):
        name = f"r_{day:%Y%m%d}_020000.csv"
        expected[name] = (
            expected.get(name, b"key1,fileName,ANI,CREATED,agentID\r\n")
            + f"{record}\r\n".encode()
        )
    assert {
        path.name: path.read_bytes() for path in list_visible_paths(tmp_path)
    } == expected
