"""Deduplicate calls: the switch sends some records twice, and others as both a partial and a complete record."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.functions.text import has_text
from ringledger.operators.relational import nulls_last_sort_key
from ringledger.sources.tables import read_table
from ringledger.storage.tables import publish_table
from ringledger.storage.workspace import create_scratch_folder


def deduplicate(calls: DataFrame) -> DataFrame:
    """Keep the record with the fewest nulls for each `uniqueid`, with the original row count in `copies`.

    Ties are broken by the smallest column values. Records without an ID are merged only with exact duplicates.
    """
    value_columns = [name for name in calls.columns if name != "uniqueid"]
    null_count = sum(F.isnull(name).cast("int") for name in value_columns)
    return (
        calls.withColumn("gaps", null_count)
        .groupBy("uniqueid", F.when(~has_text("uniqueid"), F.struct(*value_columns)))
        .agg(
            F.min(nulls_last_sort_key("gaps", *value_columns)).alias("best"),
            F.count("*").alias("copies"),
        )
        .select("uniqueid", *(f"best.{name}" for name in value_columns), "copies")
    )


def deduplicated_calls(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write one record per call to a new table, and return that table."""
    deduplicated = deduplicate(read_table(spark, data_dir, "calls"))
    return publish_table(
        deduplicated, path or f"{create_scratch_folder(spark, 'clean')}/calls"
    )
