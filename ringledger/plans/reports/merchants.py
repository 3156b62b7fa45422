"""Merchant contact summary and phone-based merchant clustering reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.functions.calls import talk_seconds
from ringledger.functions.text import has_text
from ringledger.operators.components import connected_components
from ringledger.operators.merchants import best_merchants
from ringledger.operators.relational import filter_not_null, sum_columns
from ringledger.operators.skew import lookup_join
from ringledger.sources.tables import read_tables
from ringledger.storage.workspace import materialize

# A phone linked to more merchants than this is a shared line, such as a gateway or an agency.
MAX_MERCHANTS_PER_PHONE = 20


def summarise_merchants(calls: DataFrame, merchant_history: DataFrame) -> DataFrame:
    """Aggregate calls, distinct phones, talk time and latest disposition per merchant, attributing each call once."""
    valid_calls = filter_not_null(calls, "accountcode", "callstartdate").select(
        "accountcode", "phonenumber", "callstartdate", "callduration", "dispoid"
    )
    merchants = best_merchants(merchant_history).filter("merchantid != ''")
    attributed_calls = lookup_join(valid_calls, merchants, ["accountcode"], "inner")
    # Break ties on the lowest dispoid: bitwise NOT reverses the id order, while nulls still rank below any id.
    latest_call = F.max(F.struct("callstartdate", F.bitwise_not("dispoid"), "dispoid"))
    return attributed_calls.groupBy("merchantid").agg(
        F.count("*").alias("call_count"),
        F.expr("count(DISTINCT nullif(phonenumber, '')) AS phone_count"),
        F.sum(talk_seconds()).alias("talk_seconds"),
        F.min("callstartdate").alias("first_call"),
        F.max("callstartdate").alias("last_call"),
        latest_call["dispoid"].alias("last_dispoid"),
    )


def cluster_merchants(
    calls: DataFrame,
    merchant_history: DataFrame,
    max_merchants_per_phone: int = MAX_MERCHANTS_PER_PHONE,
) -> DataFrame:
    """Cluster merchants into connected components linked by common phone numbers, excluding shared lines."""
    account_phones = calls.filter(
        has_text("accountcode") & has_text("phonenumber")
    ).select("accountcode", "phonenumber")
    account_merchants = merchant_history.filter(
        has_text("accountcode") & has_text("merchantid")
    ).select("accountcode", "merchantid")
    merchants_per_phone = materialize(
        _collect_merchants_per_phone(
            account_phones, account_merchants, max_merchants_per_phone
        )
    )

    # Linking a phone's merchants to its first one (a star graph) gives the same components as linking all pairs.
    edges = merchants_per_phone.select(
        F.col("merchants")[0].alias("a"), F.explode("merchants").alias("b")
    )
    components = connected_components(edges).toDF("merchantid", "component")

    merchants_with_calls = lookup_join(
        account_merchants,
        account_phones.select("accountcode").distinct(),
        ["accountcode"],
        "semi",
    )
    phone_counts = merchants_with_calls.selectExpr("merchantid", "0 AS phones").union(
        merchants_per_phone.selectExpr("merchants[0]", "1")
    )
    members = materialize(
        phone_counts.groupBy("merchantid")
        .agg(*sum_columns("phones"))
        .join(components, "merchantid", "left")
        .withColumn("component", F.coalesce("component", "merchantid"))
    )
    clusters = members.groupBy("component").agg(
        F.min("merchantid").alias("cluster_id"),
        F.count("*").alias("cluster_merchants"),
        F.sum("phones").alias("cluster_phones"),
    )
    return lookup_join(members.drop("phones"), clusters, ["component"], "inner").drop(
        "component"
    )


def merchant_contact_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise calls per merchant, attributing each call by history table priority."""
    return summarise_merchants(
        *read_tables(spark, data_dir, "calls", "merchant_history")
    )


def merchant_phone_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster merchant ids that share phone numbers, directly or transitively, and so may be the same business."""
    return cluster_merchants(*read_tables(spark, data_dir, "calls", "merchant_history"))


def _collect_merchants_per_phone(
    account_phones: DataFrame, account_merchants: DataFrame, max_merchants: int
) -> DataFrame:
    """Collect a sorted `merchants` array for each phone linked to at most `max_merchants` merchants.

    If an account code exceeds the limit, all its phones are shared lines. Its merchants are replaced
    by a single null sentinel, which caps the join fan-out at `max_merchants` rows per call. Arrays are
    collected only for phones that have passed the count check.
    """
    distinct_pairs = account_merchants.distinct()
    accounts_over_limit = (
        distinct_pairs.groupBy("accountcode")
        .count()
        .filter(F.col("count") > max_merchants)
    )
    pairs_within_limit = lookup_join(
        distinct_pairs,
        accounts_over_limit,
        ["accountcode"],
        "anti",
        keys_from=account_merchants,
    )
    merchants = pairs_within_limit.unionByName(
        accounts_over_limit.select("accountcode"), allowMissingColumns=True
    )
    links = materialize(
        lookup_join(account_phones, merchants, ["accountcode"], "inner")
        .drop("accountcode")
        .distinct()
    )
    is_shared = (F.count("*") > max_merchants) | F.bool_or(F.isnull("merchantid"))
    shared_lines = (
        links.groupBy("phonenumber").agg(is_shared.alias("shared")).filter("shared")
    )
    unshared_links = lookup_join(links, shared_lines, ["phonenumber"], "anti")
    return unshared_links.groupBy("phonenumber").agg(
        F.sort_array(F.collect_list("merchantid")).alias("merchants")
    )
