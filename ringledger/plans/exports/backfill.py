"""Backfill a manifest over a range of days."""

from datetime import datetime, time
from itertools import batched
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ringledger.functions.times import Period, day_literal
from ringledger.operators.relational import collect_distinct_dates, filter_in
from ringledger.plans.defaults import RUN_TIME, VENDOR
from ringledger.plans.exports.manifests import MERCHANT, PRIOR_DAY, Manifest
from ringledger.sources.tables import ParquetSource, Source
from ringledger.storage.csv_files import read_csv
from ringledger.storage.files import Location
from ringledger.storage.outbox import (
    RUNS_FOLDER,
    Delivery,
    Outbox,
    export_days,
    stamp_of,
)
from ringledger.storage.workspace import create_scratch_folder

DAYS_PER_PASS = 31


def backfill_manifest(
    spark: SparkSession,
    manifest: Manifest,
    source: Source,
    run_time: time,
    vendor: str,
    outbox: Outbox,
    period: Period | None = None,
    resume: bool = False,
    days_per_pass: int = DAYS_PER_PASS,
) -> list[Delivery]:
    """Publish a manifest for every day of `period`, or every day with calls, and return the new deliveries.

    Each delivery overwrites the existing output for its day; other days are unaffected. Days are processed
    in batches of `days_per_pass`. Each batch joins the lookups once and is published before the next starts.
    To resume an interrupted run, rerun with the same `run_time` and `resume=True`, which builds only the
    days that the interrupted run did not publish.
    """
    days = (
        period.days()
        if period
        else collect_distinct_dates(
            source.scan_table("calls", ["callstartdate"]), "callstartdate"
        )
    )
    published_stamps = _begin_run(spark, outbox, run_time, resume)

    deliveries = []
    for batch in batched(
        (day for day in days if stamp_of(day, run_time) not in published_stamps),
        days_per_pass,
    ):
        entries = manifest.entries(source, Period.of_days(batch[0], batch[-1]))
        batch_entries = filter_in(entries, "report_day", map(day_literal, batch))
        deliveries += export_days(
            batch_entries, outbox, manifest.printed(vendor), batch, run_time
        )
    return deliveries


def prior_day_manifest_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the prior-day (ticket and disposition) manifest for every day with calls."""
    return _backfill_and_read(PRIOR_DAY, spark, data_dir)


def merchant_manifest_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the merchant manifest for every day with calls."""
    return _backfill_and_read(MERCHANT, spark, data_dir)


def _begin_run(
    spark: SparkSession, outbox: Outbox, run_time: time, resume: bool
) -> set[datetime]:
    """Write a start marker for a new run, or return the delivery timestamps a resumed run has already published.

    Earlier runs may have used the same file names, so only deliveries modified after the latest marker count.
    """
    marker_dir = (
        Location(spark, outbox.folder)
        / RUNS_FOLDER
        / f"{outbox.prefix}_{run_time:%H%M%S}"
    )
    if resume and (start_markers := marker_dir.names()):
        started_at = max((marker_dir / name).modified() for name in start_markers)
        mtimes = {
            stamp: Location(spark, outbox.path_for(stamp)).modified()
            for stamp in outbox.published(spark)
        }
        return {stamp for stamp, mtime in mtimes.items() if mtime > started_at}
    (marker_dir / f"started-{uuid4().hex}").write_text()
    return set()


def _backfill_and_read(
    manifest: Manifest, spark: SparkSession, data_dir: str
) -> DataFrame:
    outbox = Outbox(create_scratch_folder(spark, "outbox"), manifest.name)
    deliveries = backfill_manifest(
        spark, manifest, ParquetSource(spark, data_dir), RUN_TIME, VENDOR, outbox
    )
    return read_csv(spark, [delivery.path for delivery in deliveries], manifest.layout)
