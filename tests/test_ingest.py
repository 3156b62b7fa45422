"""Test the output of the ingest jobs, including interrupted runs and reruns."""

from collections import Counter
from datetime import date, datetime, time

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ringledger.functions.times import Period
from ringledger.plans.exports.manifests import SAME_DAY_LAYOUT
from ringledger.plans.ingest import expected_sql
from ringledger.plans.ingest.archive import load_archive
from ringledger.plans.ingest.feed import (
    merge_feed,
    open_call_table,
    validate_and_split_feed,
)
from ringledger.plans.ingest.snapshot import Snapshot
from ringledger.schemas import CALL_FEED, CALLS, TEXT, SchemaMismatch
from ringledger.sources.tables import (
    DataFrameSource,
    ParquetSource,
    read_table,
    read_tables,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    collect_rows,
    run_sql,
    stop_at_publication,
    list_visible_paths,
)

DAY = date(2024, 1, 15)


def test_snapshot_raises_for_unloaded_days(spark, awkward_dir, tmp_path):
    snapshot = Snapshot(
        spark, str(tmp_path / "a [1]"), ParquetSource(spark, awkward_dir)
    )
    empty_day = date(2024, 1, 17)
    snapshot.load(DAY)
    for period in (None, Period.of_days(DAY, empty_day)):
        with pytest.raises(LookupError, match="does not hold"):
            snapshot.table("calls", period)

    snapshot.load()
    assert snapshot.table("calls", Period.of_days(empty_day)).isEmpty()
    assert not snapshot.table("calls", Period.of_days(DAY, empty_day)).isEmpty()
    with pytest.raises(LookupError, match="calls of 2025-01-01"):
        snapshot.table("calls", Period.of_days(date(2025, 1, 1)))


def test_snapshot_writes_nothing_on_schema_mismatch(spark, awkward_dir, tmp_path):
    calls, recordings = read_tables(spark, awkward_dir, "calls", "recordings")
    string_date_df = recordings.withColumn(
        "eventdate", F.col("eventdate").cast("string")
    )
    source = DataFrameSource(
        {"calls": calls, "recordings": string_date_df}, {"recordings.eventdate": TEXT}
    )
    with pytest.raises(SchemaMismatch, match="eventdate is string"):
        Snapshot(spark, str(tmp_path), source).load()
    assert list(tmp_path.iterdir()) == []


def test_validation_casts_accepted_rows_and_keeps_quarantined_rows_raw(
    spark, awkward_dir, tmp_path
):
    feed = read_table(spark, awkward_dir, "call_feed")
    result = validate_and_split_feed(feed, str(tmp_path / "screened"))
    status = {
        row[0]: row[1]
        for row in run_sql(awkward_dir, expected_sql.CALL_FEED_VALIDATION_SQL)
    }
    assert result.counts == Counter(status.values())
    assert (
        spark.read.parquet(str(tmp_path / "screened/accepted"))
        .select(*CALLS.names)
        .schema
        == CALLS
    )
    rejected = [
        (*row, status[row[0]])
        for row in set(collect_rows(feed))
        if status[row[0]] in ("no_id", "bad_start")
    ]
    assert_same_rows(
        collect_rows(result.quarantined.select(*CALL_FEED.names, "status")), rejected
    )


def test_merge_handles_interruption_replay_and_stale_feed(spark, awkward_dir, tmp_path):
    source = ParquetSource(spark, awkward_dir)
    feed = source.table("call_feed")
    table = open_call_table(spark, str(tmp_path), source)
    with stop_at_publication(0):
        merge_feed(table, feed)
    assert_same_rows(
        collect_rows(table.read().select(*CALLS.names)),
        collect_rows(source.table("calls")),
    )

    for batch_df in (feed, feed, feed.filter("feedid < 300")):
        merge_feed(open_call_table(spark, str(tmp_path), source), batch_df)
    assert_matches_sql(
        table.read().drop("feedid"), awkward_dir, expected_sql.CALL_FEED_UPSERT_SQL
    )
    assert len(list_visible_paths(tmp_path)) == 2


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    calls = create_df(
        spark,
        "calls",
        [
            {"uniqueid": f"U{n}", "callstartdate": datetime(2024, 1, n)}
            for n in (1, 2, 3)
        ],
    )
    table = open_call_table(spark, str(tmp_path), DataFrameSource({"calls": calls}))
    updated_call = {
        "feedid": 1,
        "uniqueid": "U1",
        "callstartdate": "2024-01-02T08:00:00",
    }
    merge_feed(table, create_df(spark, "call_feed", [updated_call]))
    assert [
        path.name for path in list_visible_paths(list_visible_paths(tmp_path)[-1])
    ] == ["day=2024-01-01", "day=2024-01-02"]
    assert dict(
        collect_rows(table.read().select("uniqueid", F.day("callstartdate")))
    ) == {"U1": 2, "U2": 2, "U3": 3}


# These corrupt files are synthetic.
@pytest.mark.parametrize(
    "content, error, message",
    [
        ("key1,other\r\n", PySparkException, "bad.csv has the header of none"),
        (
            f"{SAME_DAY_LAYOUT.header_line}\r\n{'x,' * 14}x\r\n",
            PySparkException,
            "unreadable CREATED",
        ),
    ],
)
def test_load_archive_rejects_corrupt_files(spark, tmp_path, content, error, message):
    (tmp_path / "bad.csv").write_bytes(content.encode())
    with pytest.raises(error, match=message):
        load_archive(spark, str(tmp_path), str(tmp_path / "table"))
    assert not (tmp_path / "table").exists()
