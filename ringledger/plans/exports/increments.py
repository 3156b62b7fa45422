"""Incremental exports every six hours, each containing only the records that are new since the previous run."""

from datetime import datetime, time
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.functions.calls import is_inbound_or_outbound
from ringledger.functions.text import base_name
from ringledger.functions.times import (
    DAY,
    HOUR,
    Period,
    floor_time,
    add_seconds,
    add_seconds_clamped,
    timestamp_ntz_literal,
)
from ringledger.operators.matching import match_recordings
from ringledger.operators.relational import collect_distinct_dates
from ringledger.sources.tables import ParquetSource, Source
from ringledger.storage.csv_files import Layout
from ringledger.storage.files import Location
from ringledger.storage.outbox import Delivery, Outbox, export_series
from ringledger.storage.workspace import materialize, create_scratch_folder

RUN_INTERVAL_SECONDS = 6 * HOUR

# Placeholder calls use the maximum date, so the following midnight would overflow.
MAX_RUN_TIME = datetime.max.replace(microsecond=0)

INCREMENT_LAYOUT = Layout(
    [
        "run_at",
        "report_day",
        "accountcode",
        "file_name",
        "uniqueid",
        "calltype",
        "callstartdate",
        "eventdate",
    ],
    order_by=["callstartdate"],
)


class CatchUpResult(NamedTuple):
    """The deliveries published for the pending runs, and the rows they contain."""

    deliveries: list[Delivery]
    rows: DataFrame


def assign_runs(recordings: DataFrame, calls: DataFrame) -> DataFrame:
    """Join recordings to inbound and outbound calls, and set `run_at` to the first run after both timestamps."""
    pairs = match_recordings(recordings, calls.filter(is_inbound_or_outbound()))
    interval_start = floor_time(
        F.greatest("callstartdate", "eventdate"), RUN_INTERVAL_SECONDS
    )
    run_at = F.least(
        add_seconds(interval_start, RUN_INTERVAL_SECONDS),
        timestamp_ntz_literal(MAX_RUN_TIME),
    )
    derived_columns = {"run_at": run_at, "file_name": base_name(F.col("recfilename"))}
    return pairs.withColumns(derived_columns).select(*INCREMENT_LAYOUT.columns)


def deliver_increments(
    spark: SparkSession, source: Source, outbox: Outbox, until: datetime
) -> CatchUpResult:
    """Publish, in order, every run after the last completed one, up to and including `until`.

    Each run on a day with calls produces a delivery named after its timestamp, header-only if there are
    no new rows. Only the days of the pending runs are read. Late-arriving pairs whose run was already
    published appear in no increment; the daily manifests include them.
    """
    checkpoint = last_completed_run(spark, outbox)
    period = (
        None
        if checkpoint is None
        else Period(datetime.combine(checkpoint.date(), time.min), until)
    )
    recordings = source.table("recordings", period)
    calls = source.table("calls", period)
    scheduled_runs = [
        min(add_seconds_clamped(datetime.combine(day, time.min), offset), MAX_RUN_TIME)
        for day in collect_distinct_dates(calls, "callstartdate")
        for offset in range(RUN_INTERVAL_SECONDS, DAY + 1, RUN_INTERVAL_SECONDS)
    ]
    pending = [
        run
        for run in scheduled_runs
        if (checkpoint is None or run > checkpoint) and run <= until
    ]
    is_pending = (
        F.col("run_at").between(
            timestamp_ntz_literal(pending[0]), timestamp_ntz_literal(pending[-1])
        )
        if pending
        else F.lit(False)
    )
    increments = materialize(assign_runs(recordings, calls).filter(is_pending))
    save_checkpoint = partial(_record_completion, _progress_location(spark, outbox))
    deliveries = export_series(
        increments,
        outbox,
        INCREMENT_LAYOUT,
        "run_at",
        dict(zip(pending, pending)),
        after_each=save_checkpoint,
    )
    return CatchUpResult(deliveries, increments)


def last_completed_run(spark: SparkSession, outbox: Outbox) -> datetime | None:
    """Return the timestamp of the latest published run, or None if there is none.

    A checkpoint is stored alongside the deliveries, so consumers can safely remove them. Remaining
    deliveries also count, in case the job stopped between publishing and checkpointing.
    """
    checkpoints = map(datetime.fromisoformat, _progress_location(spark, outbox).names())
    return max([*checkpoints, *outbox.published(spark)], default=None)


def intraday_manifest_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every six-hour increment in the source data, and return each published pair with its run time."""
    outbox = Outbox(create_scratch_folder(spark, "outbox"), "increment")
    return deliver_increments(
        spark, ParquetSource(spark, data_dir), outbox, until=datetime.max
    ).rows


def _progress_location(spark: SparkSession, outbox: Outbox) -> Location:
    return Location(spark, outbox.folder) / "_last_run" / outbox.prefix


def _record_completion(progress: Location, delivery: Delivery) -> None:
    """Store the checkpoint as the name of an empty marker file, so that a single rename updates it."""
    marker = progress / delivery.stamp.isoformat().replace(":", "")
    existing_markers = progress.names()
    if existing_markers:
        (progress / existing_markers[-1]).move_to(marker)
    else:
        marker.write_text()
