"""The command line. An error is printed with its traceback and gives a non-zero exit status."""

import argparse
import logging
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime, time

from pyspark.sql import SparkSession

from ringledger.catalog import REPORTS, STREAMS
from ringledger.functions.times import Period
from ringledger.plans.exports.backfill import backfill_manifest
from ringledger.plans.exports.daily_run import run_daily_exports
from ringledger.plans.exports.increments import deliver_increments
from ringledger.plans.exports.manifests import MANIFESTS, export_manifest
from ringledger.plans.exports.ordered_files import publish_daily_files
from ringledger.plans.exports.supplements import (
    export_supplements,
    load_late_recordings,
)
from ringledger.plans.ingest.archive import load_archive
from ringledger.plans.ingest.erasure import erase_callers
from ringledger.plans.ingest.extract import extract_day, search_recordings
from ringledger.plans.ingest.feed import (
    merge_feed,
    open_call_table,
    validate_and_split_feed,
)
from ringledger.plans.ingest.snapshot import Snapshot
from ringledger.session import build_session
from ringledger.sources.config import DEFAULT_SECTION, load_source, resolve_section
from ringledger.sources.tables import ParquetSource, Source
from ringledger.storage.outbox import Delivery, Outbox
from ringledger.storage.tables import publish_table

Arguments = argparse.Namespace


def export(spark: SparkSession, args: Arguments) -> None:
    """Publish one manifest."""
    source = _build_source(spark, args, args.manifest)
    outbox = _build_outbox(args, args.manifest)
    _print_deliveries(
        [
            export_manifest(
                MANIFESTS[args.manifest],
                source,
                args.as_of,
                args.run_time,
                args.vendor,
                outbox,
            )
        ]
    )


def daily(spark: SparkSession, args: Arguments) -> None:
    """Publish the three manifests for a date, or those that an unfinished run left missing."""
    described = args.source.endswith(".toml")
    sections = {
        name: resolve_section(args.source, name) if described else DEFAULT_SECTION
        for name in MANIFESTS
    }
    opened = {
        section: _build_source(spark, args, section)
        for section in set(sections.values())
    }
    sources = {name: opened[section] for name, section in sections.items()}
    deliveries = run_daily_exports(
        spark,
        sources,
        args.as_of,
        args.run_time,
        args.vendor,
        args.out,
        args.single_file,
    )
    _print_deliveries(deliveries.values())


def backfill(spark: SparkSession, args: Arguments) -> None:
    """Rebuild a manifest for a range of days, or for all days on file."""
    source = _build_source(spark, args, args.manifest)
    outbox = _build_outbox(args, args.manifest)
    manifest = MANIFESTS[args.manifest]
    period = _build_period(args)
    run_time = args.resume or args.run_time
    resume = args.resume is not None
    _print_deliveries(
        backfill_manifest(
            spark, manifest, source, run_time, args.vendor, outbox, period, resume
        )
    )


def increments(spark: SparkSession, args: Arguments) -> None:
    """Deliver the six-hourly increments that are due."""
    _print_deliveries(
        deliver_increments(
            spark,
            _build_source(spark, args),
            _build_outbox(args, "increment"),
            args.until,
        ).deliveries
    )


def supplements(spark: SparkSession, args: Arguments) -> None:
    """Publish the recordings that were logged on a later day than their call."""
    late = load_late_recordings(_build_source(spark, args), _build_period(args))
    _print_deliveries(
        export_supplements(late, _build_outbox(args, "supplement"), args.run_time)
    )


def daily_files(spark: SparkSession, args: Arguments) -> None:
    """Publish each day's recording list as one byte-exact file."""
    prefix = args.prefix or "recordings"
    _print_deliveries(
        publish_daily_files(
            _build_source(spark, args),
            args.out,
            prefix,
            args.run_time,
            _build_period(args),
        )
    )


def snapshot(spark: SparkSession, args: Arguments) -> None:
    """Land calls and recordings in tables stored by day."""
    Snapshot(spark, args.out, _build_source(spark, args)).load(args.day)


def extract(spark: SparkSession, args: Arguments) -> None:
    """Write one day's matched calls and recordings to a new table."""
    publish_table(extract_day(_build_source(spark, args), args.as_of), args.out)


def search(spark: SparkSession, args: Arguments) -> None:
    """Write the recordings of a time range and some call types to a new table."""
    publish_table(
        search_recordings(
            _build_source(spark, args),
            Period(*args.between),
            args.call_types,
            args.label,
        ),
        args.out,
    )


def screen(spark: SparkSession, args: Arguments) -> None:
    """Sort the call feed into accepted and quarantined records."""
    for status, count in sorted(
        validate_and_split_feed(
            _build_source(spark, args).table("call_feed"), args.out
        ).counts.items()
    ):
        print(status, count, sep="\t")


def merge(spark: SparkSession, args: Arguments) -> None:
    """Merge the call feed into the stored call table, which is filled from the source the first time."""
    source = _build_source(spark, args)
    merge_feed(open_call_table(spark, args.out, source), source.table("call_feed"))


def erase(spark: SparkSession, args: Arguments) -> None:
    """Write the tables without the callers who asked to be erased, with a receipt."""
    erase_callers(
        _build_source(spark, args), spark.read.parquet(args.requests), args.out
    )


def unarchive(spark: SparkSession, args: Arguments) -> None:
    """Load a folder of published manifests into a new typed table."""
    load_archive(spark, args.archive, args.out)


def report(spark: SparkSession, args: Arguments) -> None:
    """Write an audit, report, estimate or model result to a new table."""
    publish_table(REPORTS[args.report](spark, args.data), args.out)


def stream(spark: SparkSession, args: Arguments) -> None:
    """Bring a streaming job's tables up to date with the files that have arrived."""
    STREAMS[args.stream](spark, args.data, args.out)


def build_parser(now: datetime) -> argparse.ArgumentParser:
    """The commands and their options. All defaults come from the one reading of the clock in `now`."""
    day = date.fromisoformat
    moment = datetime.fromisoformat
    options = {
        "manifest": {"choices": MANIFESTS},
        "report": {"choices": REPORTS, "metavar": "NAME", "help": "one of %(choices)s"},
        "stream": {"choices": STREAMS, "metavar": "NAME", "help": "one of %(choices)s"},
        "archive": {"help": "folder of published manifests"},
        "--data": {"required": True, "help": "folder of Parquet tables"},
        "--source": {
            "required": True,
            "help": "folder of Parquet tables, or a .toml file that describes sources",
        },
        "--day-column": {
            "help": "date column by which the folder's calls and recordings are partitioned"
        },
        "--zone": {
            "help": "the centre's time zone, if the folder's times are instants"
        },
        "--requests": {
            "required": True,
            "help": "Parquet table with a phonenumber column",
        },
        "--snapshot": {
            "help": "read calls and recordings from the snapshot in this folder"
        },
        "--out": {"required": True, "help": "folder to write to"},
        "--vendor": {"required": True, "help": "label in the vendor column"},
        "--prefix": {"help": "start of the file names"},
        "--single-file": {
            "action": "store_true",
            "help": "publish files rather than folders of parts",
        },
        "--as-of": {
            "type": day,
            "default": now.date(),
            "help": "date of the run (default: today)",
        },
        "--run-time": {
            "type": time.fromisoformat,
            "default": now.time(),
            "help": "time in file names (default: now)",
        },
        "--until": {
            "type": moment,
            "default": now,
            "help": "time of the last run to deliver (default: now)",
        },
        "--day": {"type": day, "help": "reload only this day"},
        "--days": {
            "type": day,
            "nargs": 2,
            "metavar": ("FIRST", "LAST"),
            "help": "default: all days on file",
        },
        "--resume": {
            "type": time.fromisoformat,
            "metavar": "RUN_TIME",
            "help": "finish the stopped run of this time",
        },
        "--between": {
            "type": moment,
            "nargs": 2,
            "required": True,
            "metavar": ("START", "END"),
        },
        "--call-types": {"nargs": "+", "required": True},
        "--label": {"default": "", "help": "text to stamp on every row"},
    }
    parser = argparse.ArgumentParser(
        prog="ringledger", description="Call-centre recording manifests and analytics."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(run: Callable[[SparkSession, Arguments], None], *names: str) -> None:
        command = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run, snapshot=None, day_column=None, zone=None)
        for name in (*names, "--out"):
            command.add_argument(name, **options[name])

    reads = ("--source", "--day-column", "--zone", "--snapshot")
    publishes = ("--prefix", "--single-file")
    add(export, "manifest", *reads, *publishes, "--vendor", "--as-of", "--run-time")
    add(daily, *reads, "--single-file", "--vendor", "--as-of", "--run-time")
    add(
        backfill,
        "manifest",
        *reads,
        *publishes,
        "--vendor",
        "--days",
        "--run-time",
        "--resume"
    )
    add(increments, *reads, *publishes, "--until")
    add(supplements, *reads, *publishes, "--days", "--run-time")
    add(daily_files, *reads, "--prefix", "--days", "--run-time")
    add(snapshot, "--source", "--day-column", "--zone", "--day")
    add(extract, *reads, "--as-of")
    add(search, *reads, "--between", "--call-types", "--label")
    add(screen, "--source")
    add(merge, *reads)
    add(erase, "--source", "--requests")
    add(unarchive, "archive")
    add(report, "report", "--data")
    add(stream, "stream", "--data")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = build_parser(datetime.now().replace(microsecond=0)).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    args.run(build_session(), args)


def _build_source(
    spark: SparkSession, args: Arguments, section: str = DEFAULT_SECTION
) -> Source:
    if args.source.endswith(".toml"):
        origin = load_source(spark, args.source, section)
    else:
        origin = ParquetSource(
            spark, args.source, verify=True, day_column=args.day_column, zone=args.zone
        )
    return Snapshot(spark, args.snapshot, origin) if args.snapshot else origin


def _build_period(args: Arguments) -> Period | None:
    return Period.of_days(*args.days) if args.days else None


def _build_outbox(args: Arguments, default_prefix: str) -> Outbox:
    return Outbox(args.out, args.prefix or default_prefix, args.single_file)


def _print_deliveries(deliveries: Iterable[Delivery]) -> None:
    for delivery in deliveries:
        print(delivery.path, delivery.records, sep="\t")
