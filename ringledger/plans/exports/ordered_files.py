"""Export one byte-reproducible file per day, for consumers that cannot read a directory of part files."""

from collections.abc import Sequence
from datetime import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.functions.calls import is_inbound_or_outbound
from ringledger.functions.text import base_name, format_csv_record
from ringledger.functions.times import Period, format_timestamp
from ringledger.operators.lookups import lookup_agent
from ringledger.operators.matching import match_recordings
from ringledger.operators.relational import collect_distinct_dates, project_layout
from ringledger.operators.skew import lookup_join
from ringledger.plans.defaults import RUN_TIME
from ringledger.sources.tables import ParquetSource, Source
from ringledger.storage.csv_files import Layout, read_csv
from ringledger.storage.outbox import Delivery, Outbox, export_days
from ringledger.storage.workspace import materialize, create_scratch_folder

RECORDING_LIST_LAYOUT = Layout(
    ["key1", "fileName", "ANI", "CREATED", "agentID"],
    order_by=["callstartdate", "record_text"],
)


def publish_daily_files(
    source: Source,
    output_dir: str,
    prefix: str,
    run_time: time,
    period: Period | None = None,
) -> list[Delivery]:
    """Publish one recording list file for each day of `period`, or every day, overwriting any existing file.

    Records are sorted by call start time, then record text, so the same rows always produce the same bytes.
    """
    column_exprs = {
        "key1": F.col("accountcode"),
        "fileName": base_name(F.col("recfilename")),
        "ANI": F.col("phonenumber"),
        "CREATED": format_timestamp(F.col("callstartdate")),
        "agentID": F.col("agent_name"),
    }
    pairs = match_recordings(
        source.table("recordings", period),
        source.table("calls", period).filter(is_inbound_or_outbound()),
    )
    required_columns = (
        "report_day",
        "accountcode",
        "recfilename",
        "phonenumber",
        "callstartdate",
        "agentid",
    )
    pairs = materialize(pairs.select(*required_columns))
    records = project_layout(
        lookup_agent(pairs, source.table("agents")),
        column_exprs,
        keep=["report_day", "callstartdate"],
    )
    output_df = records.withColumn("record_text", format_csv_record(list(column_exprs)))
    outbox = Outbox(output_dir, prefix, single_file=True)
    return export_days(
        output_df,
        outbox,
        RECORDING_LIST_LAYOUT,
        collect_distinct_dates(pairs, "report_day"),
        run_time,
    )


def read_published_records(
    spark: SparkSession, deliveries: Sequence[Delivery]
) -> DataFrame:
    """Read the daily files, deriving each record's `record_no` from read order to avoid a sort."""
    records = materialize(
        read_csv(
            spark, [delivery.path for delivery in deliveries], RECORDING_LIST_LAYOUT
        ).select(
            F.col("CREATED").try_cast("date").alias("report_day"),
            F.monotonically_increasing_id().alias("place"),
            format_csv_record(RECORDING_LIST_LAYOUT.columns).alias("record_text"),
        )
    )
    day_offsets = materialize(
        records.groupBy("report_day").agg(F.min("place").alias("first"))
    )
    records_with_offsets = lookup_join(records, day_offsets, ["report_day"], "inner")
    return records_with_offsets.selectExpr(
        "report_day", "place - first + 1 AS record_no", "record_text"
    )


def ordered_daily_files(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Publish each day's recording list as a single file, and return each record with its position in that file."""
    source = ParquetSource(spark, data_dir)
    output_dir = create_scratch_folder(spark, "outbox")
    return read_published_records(
        spark, publish_daily_files(source, output_dir, "recordings", RUN_TIME, period)
    )
