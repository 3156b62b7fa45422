"""Reconcile delivered manifests against the current source data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.functions.times import format_timestamp
from ringledger.operators.relational import project_layout, sum_columns
from ringledger.operators.skew import lookup_join
from ringledger.plans.defaults import VENDOR
from ringledger.plans.exports.manifests import PRIOR_DAY
from ringledger.sources.tables import ParquetSource, Source

# Maps each string column of `delivered_records` to the manifest column it came from.
RECONCILED_COLUMNS = {
    "accountcode": "key1",
    "filename": "fileName",
    "ticketid": "ticketId",
    "direction": "callType",
    "phonenumber": "ANI",
    "agent": "agentID",
    "t1": "T1",
    "campaign": "campaign",
    "disposition": "disposition_name",
}


def reconcile_deliveries(source: Source) -> DataFrame:
    """Count missing and surplus records in each day's latest prior-day delivery, relative to the current sources.

    A single aggregation counts both sides by their column values, so duplicates never fan out in a join.
    """
    latest_deliveries = source.table("deliveries").groupBy(
        F.col("reportday").alias("report_day")
    )
    latest_deliveries = latest_deliveries.agg(F.max("deliveryid").alias("deliveryid"))
    delivered = project_layout(
        lookup_join(
            source.table("delivered_records"),
            latest_deliveries,
            ["deliveryid"],
            "inner",
        ),
        {name: F.col(name) for name in RECONCILED_COLUMNS}
        | {"seconds": F.zeroifnull("seconds"), "created": F.col("created")},
        keep=["report_day"],
    )
    column_exprs = PRIOR_DAY.printed(VENDOR).all_cells()
    expected = project_layout(
        PRIOR_DAY.entries(source).withColumnRenamed("copies", "due"),
        {
            name: column_exprs[manifest_column]
            for name, manifest_column in RECONCILED_COLUMNS.items()
        }
        | {
            "seconds": F.col("seconds"),
            "created": format_timestamp(F.col("callstartdate")),
        },
        keep=["report_day", "due"],
    )
    records = delivered.withColumn("sent", F.lit(1)).unionByName(
        expected, allowMissingColumns=True
    )
    counts = (
        records.groupBy(*delivered.columns)
        .agg(*sum_columns("sent", "due"))
        .select("report_day", "sent", "due")
    )
    daily_counts = (
        counts.unionByName(latest_deliveries, allowMissingColumns=True)
        .fillna(0, ["sent", "due"])
        .groupBy("report_day")
        .agg(
            F.max("deliveryid").alias("deliveryid"),
            F.sum("sent").alias("published_records"),
            F.sum("due").alias("current_records"),
            F.expr("sum(greatest(due - sent, 0)) AS missing_records"),
            F.expr("sum(greatest(sent - due, 0)) AS surplus_records"),
        )
    )
    is_reconciled = F.col("missing_records") + F.col("surplus_records") == 0
    status = (
        F.when(F.isnull("deliveryid"), "undelivered")
        .when(is_reconciled, "fresh")
        .otherwise("stale")
    )
    return daily_counts.withColumn("status", status)


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each day's manifest as fresh, stale or undelivered."""
    return reconcile_deliveries(ParquetSource(spark, data_dir))
