"""Tests for streaming jobs with out-of-order input, restarts and interrupted micro-batches."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from ringledger.catalog import STREAMS
from ringledger.schemas import SCHEMAS
from ringledger.sources.streams import stream_table
from ringledger.storage.tables import MAX_LOADS_PER_DAY, DayPartitionedTable
from ringledger.streaming import expected_sql
from ringledger.streaming.activity import session_table, start_contact_sessions
from ringledger.streaming.recordings import get_overdue_calls, start_recording_monitor
from tests.awkward import generate_edge_case_tables
from tests.support import (
    arrow_table,
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    stop_at_publication,
    list_visible_paths,
)

STREAMING_SOURCES = ["calls", "recordings", "call_feed", "merchant_history"]

# These jobs write their state first, then their output.
TWO_WRITE_JOBS = {
    "stream_same_day_manifest",
    "stream_unrecorded_call_alerts",
    "stream_campaign_traffic",
}


def write_input_batch(data_dir, **tables):
    for role, rows in tables.items():
        table_dir = data_dir / f"{role}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(arrow_table(rows, SCHEMAS[role]), table_dir / "_arriving")
        (table_dir / "_arriving").rename(
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
        )


@pytest.mark.parametrize("name", STREAMS)
def test_result_is_independent_of_arrival_order_restarts_and_compaction(
    strained, tmp_path, monkeypatch, name
):
    monkeypatch.setattr("ringledger.storage.tables.MAX_LOADS_PER_DAY", 2)
    job = STREAMS[name]
    data_dir = tmp_path / "data"
    tables = generate_edge_case_tables(seed=1)
    job_args = strained, str(data_dir), str(tmp_path / "job")
    write_input_batch(
        data_dir,
        **{
            role: rows[0::3] if role in STREAMING_SOURCES else rows
            for role, rows in tables.items()
        },
    )
    job(*job_args)

    write_input_batch(
        data_dir, **{role: tables[role][1::3] for role in STREAMING_SOURCES}
    )
    with stop_at_publication(1 if name in TWO_WRITE_JOBS else 0):
        job(*job_args)
    with stop_at_publication(0, just_after=True):
        job(*job_args)

    write_input_batch(
        data_dir, **{role: tables[role][2::3] for role in STREAMING_SOURCES}
    )
    assert_matches_sql(
        job(*job_args), str(data_dir), getattr(expected_sql, f"{name.upper()}_SQL")
    )


def test_long_running_job_scans_and_lists_bounded_number_of_files(
    spark, tmp_path, monkeypatch
):
    num_batches = 32
    original_scan = DayPartitionedTable._scan
    file_counts = []

    def scan_and_count_files(*args):
        file_counts.append(len((df := original_scan(*args)).inputFiles()))
        return df

    monkeypatch.setattr(DayPartitionedTable, "_scan", scan_and_count_files)
    for batch in range(num_batches):
        write_input_batch(
            tmp_path,
            calls=[
                {"phonenumber": "1", "callstartdate": datetime(2024, 1, 1, 9, batch)}
            ],
        )
    job_dir = tmp_path / "job"
    start_contact_sessions(
        stream_table(spark, str(tmp_path), "calls", batch_bytes=1), str(job_dir)
    ).awaitTermination()
    assert collect_rows(
        session_table(spark, str(job_dir)).read().select("call_count")
    ) == [(num_batches,)]
    assert len(file_counts) > num_batches and max(file_counts) <= MAX_LOADS_PER_DAY
    assert len(list_visible_paths(job_dir / "sessions")) <= 2 * MAX_LOADS_PER_DAY


def test_late_call_merges_two_sessions_across_midnight(strained, tmp_path):
    first = datetime(2024, 1, 1, 23, 15)
    middle = datetime(2024, 1, 1, 23, 45)
    last = datetime(2024, 1, 2, 0, 15)
    job_dir = str(tmp_path / "job")

    def sessionize_calls(*start_times):
        write_input_batch(
            tmp_path,
            calls=[
                {"phonenumber": "1", "callstartdate": start, "callduration": 5}
                for start in start_times
            ],
        )
        start_contact_sessions(
            stream_table(strained, str(tmp_path), "calls"), job_dir
        ).awaitTermination()
        return collect_rows(session_table(strained, job_dir).read())

    assert_same_rows(
        sessionize_calls(first, last),
        [("1", first, first, 1, 0, 5), ("1", last, last, 1, 0, 5)],
    )
    session_table(strained, job_dir).compact()
    assert sessionize_calls(*[middle] * 8) == [("1", first, last, 10, 0, 50)]


def test_alert_fires_after_deadline_and_clears_on_late_recording(spark, tmp_path):
    start = datetime(2024, 1, 1, 23)
    deadline = datetime(2024, 1, 2, 1)
    job_dir = str(tmp_path / "job")
    write_input_batch(
        tmp_path,
        calls=[{"accountcode": "A", "callstartdate": start, "callduration": 5}],
        recordings=[],
    )
    streams = [
        stream_table(spark, str(tmp_path), role) for role in ("recordings", "calls")
    ]
    query = start_recording_monitor(*streams, job_dir, every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert collect_rows(get_overdue_calls(spark, job_dir, now=deadline)) == []
        assert collect_rows(
            get_overdue_calls(spark, job_dir, now=datetime(2024, 1, 2, 2))
        ) == [("A", start, deadline)]

        write_input_batch(tmp_path, recordings=[("A", "a.wav", deadline)])
        query.processAllAvailable()
        assert collect_rows(get_overdue_calls(spark, job_dir)) == []
    finally:
        query.stop()
