"""Campaign reach (distinct phone counts) and audience overlap, estimated from small mergeable sketches."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType

from ringledger.functions.calls import call_day, has_phone_and_start_time
from ringledger.functions.text import has_text
from ringledger.operators.ordered import trailing_days_window
from ringledger.operators.relational import filter_not_null
from ringledger.operators.skew import shuffle_partitions
from ringledger.schemas import BIGINT, schema_of
from ringledger.sources.tables import read_table
from ringledger.storage.tables import DayPartitionedTable
from ringledger.storage.workspace import materialize, create_scratch_folder

# Log2 of the sketch sizes. They give standard errors of about 0.6% and 0.8% respectively.
HLL_BITS, THETA_BITS = 15, 14

# Every input partition yields one sketch per campaign. Each campaign's merge is spread across this many tasks.
MERGE_BUCKETS = 256

_SKETCH_SCHEMA = schema_of(campid=BIGINT, call_day=DateType(), phones=BinaryType())


class ReachSketchStore:
    """Stores one HyperLogLog sketch of phones per campaign and day, to estimate reach over any date range."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = DayPartitionedTable(spark, path, _SKETCH_SCHEMA, "call_day")

    def summarise(self, calls: DataFrame) -> None:
        """Build daily sketches and overwrite the matching partitions. `calls` must cover complete days."""
        valid_calls = filter_not_null(calls, "campid").filter(
            has_phone_and_start_time()
        )
        sketch = F.hll_sketch_agg("phonenumber", HLL_BITS).alias("phones")
        self._table.replace_days(valid_calls.groupBy("campid", call_day()).agg(sketch))

    def over(self, days: Collection[date]) -> DataFrame:
        """Estimate each campaign's distinct `phones` over the given days."""
        estimate = F.hll_sketch_estimate(F.hll_union_agg("phones"))
        return self._table.read(days).groupBy("campid").agg(estimate.alias("phones"))

    def rolling(self, window_days: int = 7) -> DataFrame:
        """Estimate each campaign's distinct phones per day and over the `window_days` calendar days ending on it."""
        trailing_sketch = F.hll_union_agg("phones").over(
            trailing_days_window(["campid"], "call_day", window_days)
        )
        return self._table.read().select(
            "campid",
            "call_day",
            F.hll_sketch_estimate("phones").alias("phones_day"),
            F.hll_sketch_estimate(trailing_sketch).alias(f"phones_{window_days}d"),
        )


def estimate_overlap(calls: DataFrame) -> DataFrame:
    """Estimate the Jaccard similarity and combined audience size for every pair of campaigns.

    Each campaign is reduced to one theta sketch first, so only campaigns are paired, never calls or phones.
    """
    valid_calls = filter_not_null(calls, "campid").filter(has_text("phonenumber"))
    sketch = F.theta_sketch_agg("phonenumber", THETA_BITS).alias("phones")
    partial_sketches = (
        valid_calls.withColumn("merger", F.spark_partition_id() % MERGE_BUCKETS)
        .groupBy("campid", "merger")
        .agg(sketch)
    )
    campaign_sketches = materialize(
        partial_sketches.groupBy("campid").agg(
            F.theta_union_agg("phones", THETA_BITS).alias("phones")
        )
    )
    campaign_ids = campaign_sketches.agg(F.collect_list("campid")).scalar()
    # There are few sketch rows but each is expensive to process, so repartition them across all tasks.
    repartitioned = campaign_sketches.repartition(
        shuffle_partitions(calls.sparkSession), "campid"
    )
    pairs = repartitioned.toDF("campid_a", "phones_a").withColumn(
        "campaigns", campaign_ids
    )
    pairs = (
        pairs.withColumn("campid_b", F.explode("campaigns"))
        .filter("campid_a < campid_b")
        .drop("campaigns")
    )
    cardinalities = pairs.join(
        campaign_sketches.toDF("campid_b", "phones_b"), "campid_b"
    ).withColumns(
        {
            "either": F.theta_sketch_estimate(
                F.theta_union("phones_a", "phones_b", THETA_BITS + 2)
            ),
            "both": F.theta_sketch_estimate(
                F.theta_intersection("phones_a", "phones_b")
            ),
        }
    )
    return cardinalities.selectExpr(
        "campid_a",
        "campid_b",
        "least(`both` / either, 1) AS jaccard",
        "either AS combined_phones",
    )


def approx_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each campaign's distinct phones per day and trailing week from stored daily sketches."""
    store = ReachSketchStore(spark, create_scratch_folder(spark, "reach"))
    store.summarise(read_table(spark, data_dir, "calls"))
    return store.rolling()


def approx_campaign_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pairwise phone overlap between campaigns, to find audiences that are contacted twice."""
    return estimate_overlap(read_table(spark, data_dir, "calls"))
