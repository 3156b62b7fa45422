"""Accuracy audits for duplicate calls and ambiguous values in the manifests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.functions.calls import is_inbound_or_outbound
from ringledger.functions.text import (
    base_name,
    has_text,
    is_long_number,
    strip_space,
    coalesce_ticket_id,
)
from ringledger.functions.times import to_calendar_date
from ringledger.operators.lookups import count_history_by_phone, lookup_ticket
from ringledger.operators.matching import ACCOUNT_DAY_KEY, with_report_day
from ringledger.operators.merchants import winning_combinations
from ringledger.operators.relational import count_by, filter_not_null, sum_columns
from ringledger.operators.skew import lookup_join
from ringledger.sources.tables import read_table, read_tables
from ringledger.storage.workspace import materialize


def measure_fanout(
    recordings: DataFrame, calls: DataFrame, phone_history: DataFrame
) -> DataFrame:
    """Count the extra manifest rows per phone with multiple history rows. Multiplies counts to avoid the fan-out."""
    eligible = with_report_day(
        calls.filter(is_inbound_or_outbound()), "callstartdate"
    ).select(*ACCOUNT_DAY_KEY, "phonenumber")
    file_counts = count_by(
        with_report_day(recordings, "eventdate"), ACCOUNT_DAY_KEY, "pair_count"
    )
    pair_counts = (
        lookup_join(eligible, file_counts, ACCOUNT_DAY_KEY, "inner")
        .groupBy("phonenumber")
        .agg(*sum_columns("pair_count"))
    )
    fanout = materialize(
        pair_counts.join(
            count_history_by_phone(phone_history).filter("history_rows > 1"),
            "phonenumber",
        ).withColumn("extra_rows", F.expr("pair_count * (history_rows - 1)"))
    )
    return fanout.withColumn(
        "extra_share", F.col("extra_rows") / fanout.agg(F.sum("extra_rows")).scalar()
    )


def find_merchant_conflicts(merchant_history: DataFrame) -> DataFrame:
    """Find account codes duplicated in the merchant manifest, with each merchant's share of the rows."""
    merchant_counts = materialize(
        winning_combinations(merchant_history)
        .filter("total_combinations IS DISTINCT FROM 1")
        .groupBy("accountcode", "merchantid", "total_combinations")
        .agg(
            F.expr(
                "if(count(combinations) = count(*), try_sum(combinations), NULL) AS combinations"
            )
        )
    )
    ambiguity_flags = merchant_counts.groupBy("accountcode").agg(
        (F.count("*") > 1).alias("ambiguous")
    )
    flagged = lookup_join(merchant_counts, ambiguity_flags, ["accountcode"], "inner")
    return flagged.select(
        "accountcode", "merchantid", "combinations", "total_combinations", "ambiguous"
    )


def trace_ticket_ids(
    calls: DataFrame, recordings: DataFrame, crm_tickets: DataFrame
) -> DataFrame:
    """Count each day's manifest calls by ticket ID source (`origin`) and cleaning result (`outcome`)."""
    eligible = with_report_day(calls.filter(is_inbound_or_outbound()), "callstartdate")
    eligible = eligible.select(*ACCOUNT_DAY_KEY, "phonenumber", "uniqueid")
    recording_keys = (
        with_report_day(recordings, "eventdate").select(*ACCOUNT_DAY_KEY).distinct()
    )
    matched = lookup_ticket(
        lookup_join(eligible, recording_keys, ACCOUNT_DAY_KEY, "semi"),
        crm_tickets,
        eligible,
    )
    stripped = matched.withColumn(
        "candidate",
        strip_space(coalesce_ticket_id(F.col("ticketid"), F.col("uniqueid"))),
    )
    origin = (
        F.when(F.isnotnull("ticketid"), "crm")
        .when(F.isnotnull("uniqueid"), "call")
        .otherwise("none")
    )
    candidate = F.col("candidate")
    outcome = (
        F.when(is_long_number(candidate), "numeric")
        .when(has_text(candidate), "kept")
        .otherwise("empty")
    )
    return count_by(
        stripped,
        ["report_day", origin.alias("origin"), outcome.alias("outcome")],
        "call_count",
    )


def find_name_collisions(recordings: DataFrame) -> DataFrame:
    """Find file names shared by multiple paths on the same day."""
    files = filter_not_null(recordings, "eventdate").select(
        to_calendar_date("eventdate").alias("log_day"),
        base_name(F.col("recfilename")).alias("file_name"),
        "*",
    )
    files = files.filter("file_name != ''").withColumn(
        "digest", F.xxhash64("log_day", "file_name")
    )
    # Nearly all names are unique. Prefiltering on duplicate hashes keeps them out of the expensive distinct counts.
    duplicate_hashes = materialize(files.groupBy("digest").count().filter("count > 1"))
    return (
        lookup_join(files, duplicate_hashes, ["digest"], "semi")
        .groupBy("log_day", "file_name")
        .agg(
            F.count_distinct("recfilename").alias("path_count"),
            F.count_distinct("accountcode").alias("account_count"),
            F.min("recfilename").alias("first_path"),
            F.max("recfilename").alias("last_path"),
        )
        .filter("path_count > 1")
    )


def find_ambiguous_tickets(crm_tickets: DataFrame, calls: DataFrame) -> DataFrame:
    """Find phones with multiple distinct CRM ticket IDs, treating null as a value, and count the affected calls."""
    ambiguous_phones = (
        count_by(
            filter_not_null(crm_tickets, "phone1"), ["phone1", "ticketid"], "crm_rows"
        )
        .groupBy("phone1")
        .agg(
            *sum_columns("crm_rows"),
            F.count("*").alias("ticket_values"),
            F.min("ticketid").alias("first_ticket"),
            F.max("ticketid").alias("last_ticket"),
        )
        .filter("ticket_values > 1")
    )
    call_counts = count_by(
        calls.filter(is_inbound_or_outbound()),
        [F.col("phonenumber").alias("phone1")],
        "affected_calls",
    )
    return ambiguous_phones.join(call_counts, "phone1", "left").fillna(
        0, "affected_calls"
    )


def history_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the manifest fan-out caused by multiple history rows per phone."""
    return measure_fanout(
        *read_tables(spark, data_dir, "recordings", "calls", "phone_history")
    )


def merchant_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report calls that the merchant manifest duplicates or attributes to multiple merchants."""
    return find_merchant_conflicts(read_table(spark, data_dir, "merchant_history"))


def ticket_id_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sources of the prior-day manifest's ticket IDs and why some are blank."""
    return trace_ticket_ids(
        *read_tables(spark, data_dir, "calls", "recordings", "crm_tickets")
    )


def file_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report recordings whose file names collide downstream once their directories are stripped."""
    return find_name_collisions(read_table(spark, data_dir, "recordings"))


def ambiguous_crm_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report phones whose manifest ticket ID depends on which CRM row deduplication keeps."""
    return find_ambiguous_tickets(*read_tables(spark, data_dir, "crm_tickets", "calls"))
