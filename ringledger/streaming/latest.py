"""Current-state tables: the merchant assigned to each account code and the latest version of each call."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ringledger.functions.text import has_text
from ringledger.operators.merchants import first_choice
from ringledger.operators.relational import filter_not_null
from ringledger.schemas import BIGINT, CALL_FEED, INT, TEXT, TIME, schema_of
from ringledger.sources.streams import stream_table
from ringledger.storage.tables import KeyedTable
from ringledger.storage.workspace import create_scratch_folder
from ringledger.streaming.runner import start_upserts

_VERSIONED_COLUMNS = [
    "feedid",
    "accountcode",
    "calltype",
    "callduration",
    "callstartdate",
    "dispoid",
]

ASSIGNMENTS_SCHEMA = schema_of(
    accountcode=TEXT, merchantid=TEXT, src=INT, history_rows=BIGINT
)
LATEST_VERSIONS_SCHEMA = schema_of(
    uniqueid=TEXT,
    **{name: CALL_FEED[name].dataType for name in _VERSIONED_COLUMNS},
    versions=BIGINT,
    first_received=TIME,
)


def assignment_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table that `start_merchant_assignment` maintains in `folder`."""
    return KeyedTable(
        spark, f"{folder}/assignments", ASSIGNMENTS_SCHEMA, ["accountcode"]
    )


def latest_version_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table that `start_latest_versions` maintains in `folder`."""
    return KeyedTable(spark, f"{folder}/latest", LATEST_VERSIONS_SCHEMA, ["uniqueid"])


def start_merchant_assignment(
    merchant_history: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the highest-priority merchant for each account code, regardless of arrival order."""
    assignments = (
        filter_not_null(merchant_history, "accountcode")
        .groupBy("accountcode")
        .agg(first_choice().alias("choice"), F.count("*").alias("history_rows"))
        .select("accountcode", "choice.*", "history_rows")
    )
    return start_upserts(
        assignments,
        folder,
        assignment_table(merchant_history.sparkSession, folder),
        every,
    )


def start_latest_versions(
    feed: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the latest version and version count of each call, ignoring redelivered records."""
    latest = (
        feed.filter(has_text("uniqueid"))
        .dropDuplicates(["feedid"])
        .groupBy("uniqueid")
        .agg(
            F.max_by(F.struct(*_VERSIONED_COLUMNS), "feedid").alias("newest"),
            F.count("*").alias("versions"),
            F.min("receivedat").alias("first_received"),
        )
        .select("uniqueid", "newest.*", "versions", "first_received")
    )
    return start_upserts(
        latest, folder, latest_version_table(feed.sparkSession, folder), every
    )


def stream_merchant_assignment(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Process all available merchant history and return each account code's current merchant."""
    folder = folder or create_scratch_folder(spark, "stream")
    start_merchant_assignment(
        stream_table(spark, data_dir, "merchant_history"), folder
    ).awaitTermination()
    return assignment_table(spark, folder).read()


def stream_call_feed_latest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Process all available call feed records and return the latest version of each call."""
    folder = folder or create_scratch_folder(spark, "stream")
    start_latest_versions(
        stream_table(spark, data_dir, "call_feed"), folder
    ).awaitTermination()
    return latest_version_table(spark, folder).read()
