"""Read and write steps as standalone jobs. The `*_SQL` constants are the equivalent DuckDB queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.functions.times import Period
from ringledger.operators.relational import filter_on_day
from ringledger.plans.defaults import REPORT_DAY, RUN_TIME
from ringledger.sources import sql, tables
from ringledger.storage import csv_files, outbox
from ringledger.storage.workspace import create_scratch_folder

SCAN_TABLE_SQL = "SELECT uniqueid, accountcode, callstartdate FROM calls"


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the identifying columns of the calls table, pruning all other columns."""
    return tables.ParquetSource(spark, data_dir).scan_table(
        "calls", ["uniqueid", "accountcode", "callstartdate"]
    )


PARAMETERIZED_QUERY_SQL = f"""
SELECT '{REPORT_DAY:%Y%m%d}' AS ftpPath, * FROM recordings WHERE eventdate::DATE = '{REPORT_DAY}'
"""


def parameterized_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the report day's recordings, binding the date key and time bounds as positional parameters."""
    query = "SELECT ? AS ftpPath, * FROM {recordings} WHERE eventdate >= ? AND eventdate < ?"
    params = [f"{REPORT_DAY:%Y%m%d}", *Period.of_days(REPORT_DAY)]
    return sql.parameterized_query(
        spark,
        query,
        params,
        recordings=tables.read_table(spark, data_dir, "recordings"),
    )


WRITE_CSV_SQL = "SELECT ifnull(accountcode, '') AS accountcode, ifnull(recfilename, '') AS recfilename FROM recordings"


def write_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each recording's account code and path to CSV and read them back."""
    path = f"{create_scratch_folder(spark, 'csv')}/recordings.csv"
    layout = csv_files.Layout(["accountcode", "recfilename"])
    csv_files.write_csv(tables.read_table(spark, data_dir, "recordings"), path, layout)
    return csv_files.read_csv(spark, [path], layout)


EXPORT_DATED_SQL = f"""
SELECT *, 'recordings_{REPORT_DAY:%Y%m%d}_{RUN_TIME:%H%M%S}.csv' AS delivered_as, count(*) OVER () AS record_count
FROM ({WRITE_CSV_SQL} WHERE eventdate::DATE = '{REPORT_DAY}')
"""


def export_dated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the report day's recordings and read them back, adding the delivery's file name and record count."""
    recordings = filter_on_day(
        tables.read_table(spark, data_dir, "recordings"), "eventdate", REPORT_DAY
    )
    target = outbox.Outbox(create_scratch_folder(spark, "outbox"), "recordings")
    layout = csv_files.Layout(["accountcode", "recfilename"])
    delivery = outbox.export_dated(recordings, target, REPORT_DAY, RUN_TIME, layout)
    metadata_columns = {
        "delivered_as": F.lit(delivery.file_name),
        "record_count": F.lit(delivery.records).cast("long"),
    }
    return csv_files.read_csv(spark, [delivery.path], layout).withColumns(
        metadata_columns
    )
