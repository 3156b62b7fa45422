"""Filters, enrichment and output formats for the three daily manifests."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from datetime import date, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.functions.calls import INBOUND, OUTBOUND, call_type_label
from ringledger.functions.durations import (
    duration_elapsed,
    duration_elapsed_or_zero,
    duration_hms,
    parse_seconds,
)
from ringledger.functions.text import (
    base_name,
    blank_if_missing,
    clean_identifier,
    coalesce_ticket_id,
)
from ringledger.functions.times import (
    Period,
    date_key,
    format_timestamp,
    timestamp_text,
)
from ringledger.operators.lookups import (
    count_history_matches,
    lookup_agent,
    lookup_campaign,
    lookup_disposition,
)
from ringledger.operators.matching import MatchResult, match_for_lookups
from ringledger.operators.merchants import count_merchant_matches
from ringledger.operators.relational import filter_in, filter_not_equal
from ringledger.operators.skew import fits_broadcast
from ringledger.plans.defaults import DAY_AFTER_REPORT, REPORT_DAY, RUN_TIME, VENDOR
from ringledger.schemas import TIME_COLUMNS
from ringledger.sources.tables import ParquetSource, Reading, Source
from ringledger.storage.csv_files import Layout, read_csv
from ringledger.storage.outbox import Delivery, Outbox, export_dated
from ringledger.storage.workspace import create_scratch_folder

# The headers that downstream consumers expect, in column order.
SAME_DAY_LAYOUT = Layout(
    [
        "ticketId",
        "ftpPath",
        "fileName",
        "key1",
        "vendor",
        "callType",
        "callDuration",
        "ANI",
        "CREATED",
        "agentID",
        "T1",
        "fileSize",
        "DNIS",
        "campaign",
        "midnumber",
    ]
)
MERCHANT_LAYOUT = Layout(
    [
        "ticketId",
        "phonenumber",
        "ftpPath",
        "fileName",
        "key1",
        "vendor",
        "callType",
        "callDuration",
        "ANI",
        "CREATED",
        "agentID",
        "fileSize",
        "T1",
        "merchantid",
    ]
)
PRIOR_DAY_LAYOUT = Layout(
    [*SAME_DAY_LAYOUT.columns, "disposition_type", "disposition_name"],
    titles={
        "disposition_type": "Disposition Type",
        "disposition_name": "Disposition Name",
    },
    order_by=["callstartdate"],
)

_NAME_LOOKUPS = {
    "agents": lookup_agent,
    "campaigns": lookup_campaign,
    "dispositions": lookup_disposition,
}


@dataclass(frozen=True)
class Manifest:
    """The definition of a manifest type.

    `listed` filters the calls, `enrich` joins the source's `lookups` tables to the call-recording pairs, and
    `own_cells` returns the output column expressions specific to this manifest.
    """

    name: str
    days_back: int
    layout: Layout
    listed: Callable[[DataFrame], DataFrame]
    lookups: tuple[str, ...]
    enrich: Callable[[MatchResult, Source], DataFrame]
    own_cells: Callable[[], dict[str, Column]]

    def report_day(self, as_of: date) -> date:
        """Return the day covered by a run on `as_of`."""
        return as_of - timedelta(days=self.days_back)

    def entries(self, source: Source, period: Period | None = None) -> DataFrame:
        """Return the unformatted records for `period`, or all days, with their `report_day` and number of `copies`."""
        calls = self.listed(source.table("calls", period))
        return self.enrich(
            join_recordings_to_calls(source.table("recordings", period), calls), source
        )

    def printed(self, vendor: str) -> Layout:
        """Return the layout that formats entries into this manifest's output columns."""
        return replace(
            self.layout,
            cells=_common_output_columns(vendor) | self.own_cells(),
            has_copies=True,
        )

    def records(
        self, source: Source, vendor: str, period: Period | None = None
    ) -> DataFrame:
        """Return the records for `period`, or all days, as formatted string columns, without publishing them."""
        return self.printed(vendor).project(self.entries(source, period))


def join_recordings_to_calls(recordings: DataFrame, calls: DataFrame) -> MatchResult:
    """Join recordings to calls, dropping each recording's directory and timestamp, which no manifest outputs."""
    recording_files = recordings.withColumn(
        "recfilename", base_name(F.col("recfilename"))
    )
    return match_for_lookups(recording_files, calls, omit=["eventdate"])


def _common_output_columns(vendor: str) -> dict[str, Column]:
    return {
        "ticketId": F.col("uniqueid"),
        "ftpPath": date_key(F.col("report_day")),
        "fileName": base_name(F.col("recfilename")),
        "key1": F.col("accountcode"),
        "vendor": F.lit(vendor),
        "callType": call_type_label(F.col("calltype")),
        "ANI": F.col("phonenumber"),
        "agentID": F.col("agent_name"),
        "fileSize": F.lit(""),
        "campaign": F.col("campaign_name"),
        "midnumber": F.lit(""),
    }


def _filter_inbound_outbound(calls: DataFrame) -> DataFrame:
    return filter_in(calls, "calltype", [INBOUND, OUTBOUND])


def _exclude_inbound(calls: DataFrame) -> DataFrame:
    return filter_not_equal(calls, "calltype", INBOUND)


def _join_history_and_lookups(
    join_history: Callable[[DataFrame], DataFrame],
    matched: MatchResult,
    source: Source,
    lookup_roles: Sequence[str],
) -> DataFrame:
    """Join a history table and the lookup tables in `lookup_roles`. Join order does not affect the result.

    Broadcast lookups are joined after the history to keep their columns out of its shuffle. The others are
    joined before it, since their shuffle would undo its distribution of row copies across partitions.
    """
    df, keys_from = matched
    broadcast_lookups = []
    for role in lookup_roles:
        join_lookup = _NAME_LOOKUPS[role]
        lookup_df = source.table(role)
        if fits_broadcast(lookup_df):
            broadcast_lookups.append((join_lookup, lookup_df))
        else:
            df = join_lookup(df, lookup_df, keys_from)
    df = join_history(df)
    for join_lookup, lookup_df in broadcast_lookups:
        df = join_lookup(df, lookup_df, keys_from)
    return df


def _enrich_same_day(matched: MatchResult, source: Source) -> DataFrame:
    def join_history(df: DataFrame) -> DataFrame:
        return count_history_matches(
            df, source.table("phone_history"), matched.keys_from
        )

    return _join_history_and_lookups(
        join_history, matched, source, ["agents", "campaigns"]
    )


def _enrich_merchant(matched: MatchResult, source: Source) -> DataFrame:
    def join_history(df: DataFrame) -> DataFrame:
        history = source.table("merchant_history")
        table_count = source.family_size("merchant_history")
        return count_merchant_matches(df, history, table_count, matched.keys_from)

    return _join_history_and_lookups(join_history, matched, source, ["agents"])


def _enrich_prior_day(matched: MatchResult, source: Source) -> DataFrame:
    def join_history(df: DataFrame) -> DataFrame:
        history = source.table("phone_history")
        tickets = source.table("crm_tickets")
        return count_history_matches(df, history, matched.keys_from, tickets)

    enriched = _join_history_and_lookups(
        join_history, matched, source, ["agents", "campaigns", "dispositions"]
    )
    return enriched.withColumn("seconds", parse_seconds(F.col("callduration")))


def _same_day_columns() -> dict[str, Column]:
    return {
        "callDuration": duration_elapsed(F.col("callduration")),
        "CREATED": timestamp_text(F.col("callstartdate")),
        "T1": F.col("t1"),
        "DNIS": F.col("dnis"),
    }


def _merchant_columns() -> dict[str, Column]:
    return {
        "callDuration": duration_elapsed_or_zero(F.col("callduration")),
        "CREATED": format_timestamp(F.col("callstartdate")),
        "T1": F.lit(""),
    }


def _prior_day_columns() -> dict[str, Column]:
    # Sources that store these columns as numbers use 0 as a sentinel for missing values.
    zero_sentinel_columns = {
        "key1": "accountcode",
        "ANI": "phonenumber",
        "T1": "t1",
        "DNIS": "dnis",
    }
    return {
        "ticketId": clean_identifier(
            coalesce_ticket_id(F.col("ticketid"), F.col("uniqueid"))
        ),
        "callDuration": duration_hms(F.col("seconds")),
        "CREATED": format_timestamp(F.col("callstartdate")),
        **{
            alias: blank_if_missing(F.col(column), blank_zero=True)
            for alias, column in zero_sentinel_columns.items()
        },
    }


_BASE_LOOKUP_TABLES = "agents", "campaigns", "phone_history"

SAME_DAY = Manifest(
    "same_day",
    0,
    SAME_DAY_LAYOUT,
    _filter_inbound_outbound,
    _BASE_LOOKUP_TABLES,
    _enrich_same_day,
    _same_day_columns,
)
MERCHANT = Manifest(
    "merchant",
    0,
    MERCHANT_LAYOUT,
    _exclude_inbound,
    ("agents", "merchant_history"),
    _enrich_merchant,
    _merchant_columns,
)
PRIOR_DAY = Manifest(
    "prior_day",
    1,
    PRIOR_DAY_LAYOUT,
    _filter_inbound_outbound,
    (*_BASE_LOOKUP_TABLES, "dispositions", "crm_tickets"),
    _enrich_prior_day,
    _prior_day_columns,
)

MANIFESTS = {manifest.name: manifest for manifest in (SAME_DAY, MERCHANT, PRIOR_DAY)}


def read_manifest_inputs(
    manifests: Collection[Manifest], source: Source, as_of: date
) -> Reading:
    """Read the inputs of `manifests` once for a run on `as_of`: their lookup tables and their report days' rows."""
    days = [manifest.report_day(as_of) for manifest in manifests]
    lookups = sorted({role for manifest in manifests for role in manifest.lookups})
    return Reading.of(
        source, [*TIME_COLUMNS, *lookups], Period.of_days(min(days), max(days))
    )


def export_manifest(
    manifest: Manifest,
    source: Source,
    as_of: date,
    run_time: time,
    vendor: str,
    outbox: Outbox,
) -> Delivery:
    """Publish one manifest for a run on `as_of`. On failure, the error propagates and nothing is published."""
    day = manifest.report_day(as_of)
    entries = manifest.entries(
        read_manifest_inputs([manifest], source, as_of), Period.of_days(day)
    )
    return export_dated(entries, outbox, day, run_time, manifest.printed(vendor))


def same_day_manifest(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DAY,
    day_column: str | None = None,
) -> DataFrame:
    """Export the day's inbound and outbound recordings, with agent, campaign and phone-history match."""
    return _export_and_read(
        SAME_DAY, spark, ParquetSource(spark, data_dir, day_column=day_column), as_of
    )


def merchant_manifest(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DAY,
    day_column: str | None = None,
) -> DataFrame:
    """Export the day's recordings of non-inbound calls, with agent and merchant id."""
    return _export_and_read(
        MERCHANT, spark, ParquetSource(spark, data_dir, day_column=day_column), as_of
    )


def prior_day_manifest(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DAY_AFTER_REPORT,
    day_column: str | None = None,
) -> DataFrame:
    """Export the previous day's inbound and outbound recordings, with a cleaned ticket id and call disposition."""
    return _export_and_read(
        PRIOR_DAY, spark, ParquetSource(spark, data_dir, day_column=day_column), as_of
    )


def _export_and_read(
    manifest: Manifest, spark: SparkSession, source: Source, as_of: date
) -> DataFrame:
    outbox = Outbox(create_scratch_folder(spark, "outbox"), manifest.name)
    delivery = export_manifest(manifest, source, as_of, RUN_TIME, VENDOR, outbox)
    return read_csv(spark, [delivery.path], manifest.layout)
