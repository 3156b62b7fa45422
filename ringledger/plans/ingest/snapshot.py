"""Day-partitioned snapshots of calls and recordings, so exports read completed days rather than a live system."""

from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ringledger.functions.times import Period, to_calendar_date
from ringledger.operators.relational import union_tables
from ringledger.plans.defaults import REPORT_DAY
from ringledger.schemas import SCHEMAS, TIME_COLUMNS, enforce_schema
from ringledger.sources.tables import ParquetSource, Source
from ringledger.storage.tables import DayPartitionedTable
from ringledger.storage.workspace import create_scratch_folder


class Snapshot(Source):
    """A source that stores a copy of `origin`'s calls and recordings, and reads lookup tables from `origin`.

    Reading a day that was never loaded raises `LookupError`, which prevents publishing an empty manifest for it.
    """

    def __init__(self, spark: SparkSession, folder: str, origin: Source):
        super().__init__()
        self._origin = origin
        self._stored = {
            role: DayPartitionedTable(spark, f"{folder}/{role}", SCHEMAS[role], column)
            for role, column in TIME_COLUMNS.items()
        }

    def load(self, day: date | None = None) -> None:
        """Overwrite one day's partition from the origin, or run a full refresh if `day` is None.

        Both tables are validated against their declared schemas before either is written. An
        interrupted load is safe to retry.
        """
        period = None if day is None else Period.of_days(day)
        incoming = {
            role: enforce_schema(self._origin.table(role, period), SCHEMAS[role], role)
            for role in self._stored
        }
        for role, table in self._stored.items():
            table.replace_days(
                incoming[role], {*table.days(), None} if day is None else [day]
            )

    def summary(self) -> DataFrame:
        """Return the row count, distinct account count and time range per table and day, for source reconciliation."""
        stored = [
            table.read().select(
                F.lit(role).alias("source_table"),
                "accountcode",
                F.col(TIME_COLUMNS[role]).alias("at"),
            )
            for role, table in self._stored.items()
        ]
        return (
            union_tables(stored, ["source_table", "accountcode", "at"])
            .groupBy("source_table", to_calendar_date("at").alias("stored_day"))
            .agg(
                F.count("*").alias("row_count"),
                F.count_distinct("accountcode").alias("account_count"),
                F.min("at").alias("first_time"),
                F.max("at").alias("last_time"),
            )
        )

    def family_size(self, role: str) -> int:
        """Return the number of tables in a history table family at the origin."""
        return self._origin.family_size(role)

    def _read(
        self, role: str, location: Any, schema: StructType, period: Period | None
    ) -> DataFrame:
        if role not in self._stored:
            return self._origin.table(role)
        table = self._stored[role]
        # Only a full load writes the null partition. Empty days up to that load's last day also count as loaded.
        full_load_days = table.days_loaded_with(None)
        loaded_days = table.days()
        if period is None:
            if not full_load_days:
                raise LookupError(f"the snapshot does not hold the whole of {role}")
            return table.read()
        complete_through = max(full_load_days - {None}, default=date.min)
        for day in period.days():
            if day > complete_through and day not in loaded_days:
                raise LookupError(f"the snapshot does not hold the {role} of {day}")
        return table.read(set(period.days()))


def dated_source_snapshot(
    spark: SparkSession, data_dir: str, reload_day: date = REPORT_DAY
) -> DataFrame:
    """Snapshot calls and recordings by day, reload one day, and return a summary of the stored data."""
    snapshot = Snapshot(
        spark,
        create_scratch_folder(spark, "snapshot"),
        ParquetSource(spark, data_dir, verify=True),
    )
    snapshot.load()
    snapshot.load(reload_day)
    return snapshot.summary()
