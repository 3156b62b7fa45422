"""Call record audit trail (SCD Type 2): each version with its validity interval and changed columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ringledger.functions.text import has_text
from ringledger.operators.ordered import MAX, MIN, SUM, Timeline, with_running_aggregate
from ringledger.operators.skew import detect_hot_keys
from ringledger.plans.ingest.deduplicate import deduplicate
from ringledger.plans.ingest.feed import accepted_calls, validate
from ringledger.schemas import BIGINT, CALLS, TEXT, TIME, schema_of
from ringledger.sources.tables import read_tables
from ringledger.storage.tables import DayPartitionedTable
from ringledger.storage.workspace import materialize, create_scratch_folder

_VALUE_COLUMNS = CALLS.names[1:]
_VERSION_METADATA_SCHEMA = schema_of(
    uniqueid=TEXT,
    version_no=BIGINT,
    feedid=BIGINT,
    valid_from=TIME,
    valid_to=TIME,
    changed_columns=TEXT,
)
VERSION_HISTORY_SCHEMA = StructType([*_VERSION_METADATA_SCHEMA, *CALLS.fields[1:]])

# Records of a hot key (a call with very many corrections) are compared in slices of this many feed IDs.
_DELIVERIES_PER_SLICE = 1 << 16


def build_version_history(calls: DataFrame, feed: DataFrame) -> DataFrame:
    """Return each call's versions: its most complete stored record, then every valid feed record that changes it."""
    # Give stored records a sentinel position that sorts before every feed ID.
    stored = deduplicate(calls.filter(has_text("uniqueid"))).select(
        *CALLS.names, F.expr(f"{-1 << 64} AS place")
    )
    updates = (
        accepted_calls(validate(feed), keep=["receivedat"]).drop("status").distinct()
    )
    records = stored.unionByName(
        updates.withColumn("place", F.col("feedid")), allowMissingColumns=True
    )
    hot_keys = detect_hot_keys(feed.filter(has_text("uniqueid")), ["uniqueid"])
    timeline = Timeline(
        ["uniqueid"],
        "place",
        hot_keys,
        slices=F.expr(f"place div {_DELIVERIES_PER_SLICE}"),
    )
    # With hot keys, a running aggregate reads its input twice, so materialize it first.
    materialize_if_skewed = (lambda df: df) if hot_keys is None else materialize

    with_previous = with_running_aggregate(
        materialize_if_skewed(records),
        timeline,
        "before",
        MAX,
        F.struct("place", *_VALUE_COLUMNS),
        inclusive=False,
    )
    changed_columns = F.concat_ws(
        ",",
        *(
            F.when(~F.col(name).eqNullSafe(F.col("before")[name]), name)
            for name in _VALUE_COLUMNS
        ),
    )
    with_changes = with_previous.withColumn(
        "changed_columns", F.when(F.isnull("before"), "").otherwise(changed_columns)
    )
    versions = materialize_if_skewed(
        with_changes.filter("before IS NULL OR changed_columns != ''").drop("before")
    )
    numbered = with_running_aggregate(versions, timeline, "version_no", SUM, F.lit(1))
    reversed_timeline = timeline._replace(latest_first=True)
    with_next = with_running_aggregate(
        numbered,
        reversed_timeline,
        "after",
        MIN,
        F.struct("place", "receivedat"),
        inclusive=False,
    )
    validity_columns = {
        "valid_from": F.col("receivedat"),
        "valid_to": F.col("after.receivedat"),
    }
    return with_next.withColumns(validity_columns).select(*VERSION_HISTORY_SCHEMA.names)


def call_correction_history(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Overwrite the history table with every version of every call, and return it. Reruns are idempotent."""
    table = DayPartitionedTable(
        spark, path or create_scratch_folder(spark, "versions"), VERSION_HISTORY_SCHEMA
    )
    table.replace_days(
        build_version_history(*read_tables(spark, data_dir, "calls", "call_feed")),
        [None],
    )
    return table.read()
