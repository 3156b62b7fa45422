"""Batch readers for the source tables.

A job requests a table from a `Source` by its logical name, such as `calls`, and gets the declared
columns regardless of where it is stored. Each of the two history tables may be backed by an ordered
list of tables with the same schema, which are unioned with each table's position in `src`.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType, TimestampType

from ringledger.functions.times import Period, day_literal
from ringledger.operators.relational import (
    filter_time_range,
    union_tables,
    with_local_time,
)
from ringledger.operators.skew import materialise_if_large
from ringledger.schemas import (
    HISTORY_TABLE_COUNTS,
    SCHEMAS,
    TIME_COLUMNS,
    enforce_schema,
    schema_of,
)


class Source(ABC):
    """Base class for a set of source tables.

    `tables` maps a logical name to a table reference, or to a list of references for a history table.
    `types` overrides individual column types, as in `{"calls.callduration": DoubleType()}`; the manifests
    accept durations and ids of any numeric or string type. If call and recording timestamps are stored
    as instants, set `zone` to the call centre's time zone to convert them to local time.
    """

    def __init__(
        self,
        tables: Mapping[str, Any] | None = None,
        types: Mapping[str, DataType] | None = None,
        zone: str | None = None,
    ):
        self._tables = dict(tables or {})
        self._types = dict(types or {})
        self._zone = zone
        for name, column in TIME_COLUMNS.items():
            if zone:
                self._types[f"{name}.{column}"] = TimestampType()
            elif self._types.get(f"{name}.{column}") == TimestampType():
                raise ValueError(
                    f"{name}.{column} holds instants, so the source needs a zone"
                )
        for name, table_ref in self._tables.items():
            if name not in SCHEMAS:
                raise ValueError(
                    f"unknown table {name!r}; expected one of {', '.join(SCHEMAS)}"
                )
            if _is_list(table_ref) and not (table_ref and name in HISTORY_TABLE_COUNTS):
                raise ValueError(
                    f"{name} cannot be read from a list of {len(table_ref)} tables"
                )

    def table(self, name: str, period: Period | None = None) -> DataFrame:
        """Read a table's declared columns. `period` filters calls or recordings to a time range."""
        if period is None:
            return self.scan_table(name, SCHEMAS[name].names)
        df = self._read(
            name,
            self._tables.get(name),
            self._schema(name, SCHEMAS[name].names),
            period,
        )
        if self._zone:
            return with_local_time(df, TIME_COLUMNS[name], self._zone, period)
        return filter_time_range(df, TIME_COLUMNS[name], *period)

    def scan_table(self, name: str, columns: Sequence[str]) -> DataFrame:
        """Read only the given columns of a table."""
        table_ref = self._tables.get(name)
        if not _is_list(table_ref):
            df = self._read(name, table_ref, self._schema(name, columns), None)
            needs_local_time = self._zone and TIME_COLUMNS.get(name) in columns
            return (
                with_local_time(df, TIME_COLUMNS[name], self._zone)
                if needs_local_time
                else df
            )
        stored_schema = self._schema(
            name, [column for column in SCHEMAS[name].names if column != "src"]
        )
        dfs = [self._read(name, ref, stored_schema, None) for ref in table_ref]
        return union_tables(dfs, stored_schema.names, position="src").select(*columns)

    def fetch(self, name: str, period: Period) -> DataFrame:
        """Read calls or recordings for a period, materialising large results so they are cheap to reuse."""
        return materialise_if_large(self.table(name, period))

    def family_size(self, name: str) -> int:
        """Return the number of underlying tables that make up a history table."""
        table_ref = self._tables.get(name)
        return len(table_ref) if _is_list(table_ref) else HISTORY_TABLE_COUNTS[name]

    def _schema(self, name: str, columns: Sequence[str]) -> StructType:
        return schema_of(
            **{
                col: self._types.get(f"{name}.{col}", SCHEMAS[name][col].dataType)
                for col in columns
            }
        )

    @abstractmethod
    def _read(
        self, name: str, table_ref: Any, schema: StructType, period: Period | None
    ) -> DataFrame:
        """Read a table from `table_ref`, or from its default location if None. May skip rows outside `period`."""


class ParquetSource(Source):
    """Source backed by Parquet files or folders, by default `<folder>/<name>.parquet`.

    Tables are read with their declared schemas, so a type mismatch fails the scan and a missing column
    is null. `verify` runs a small job per table to reject both up front. If calls and recordings are
    partitioned by date, set `day_column` to enable partition pruning when reading a period.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tables: Mapping[str, str | Sequence[str]] | None = None,
        types: Mapping[str, DataType] | None = None,
        verify: bool = False,
        day_column: str | None = None,
        zone: str | None = None,
    ):
        super().__init__(tables, types, zone)
        self._spark = spark
        self._folder = folder
        self._verify = verify
        self._day_column = day_column

    def _read(
        self,
        name: str,
        table_ref: str | None,
        schema: StructType,
        period: Period | None,
    ) -> DataFrame:
        path = table_ref or table_path(self._folder, name)
        df = (
            self._spark.read if self._verify else self._spark.read.schema(schema)
        ).parquet(path)
        if period and self._day_column:
            first_day = day_literal(period.start.date())
            last_day = day_literal(period.last_day)
            df = df.filter(F.col(self._day_column).between(first_day, last_day))
        return enforce_schema(df, schema, path)


class DataFrameSource(Source):
    """Source backed by caller-supplied DataFrames, such as catalog tables."""

    def _read(
        self,
        name: str,
        table_ref: DataFrame | None,
        schema: StructType,
        period: Period | None,
    ) -> DataFrame:
        if table_ref is None:
            raise KeyError(f"no DataFrame was given for {name}")
        return enforce_schema(table_ref, schema, name)


class Reading(Source):
    """Snapshot of tables from `source`, so that all jobs in a run see the same rows without re-reading them."""

    def __init__(self, source: Source, tables: Mapping[str, DataFrame]):
        super().__init__(tables)
        self._origin = source

    @classmethod
    def of(cls, source: Source, names: Iterable[str], period: Period) -> "Reading":
        """Snapshot the named tables, filtering calls and recordings to `period`."""
        tables = {
            name: (
                source.fetch(name, period)
                if name in TIME_COLUMNS
                else source.table(name)
            )
            for name in names
        }
        return cls(source, tables)

    def fetch(self, name: str, period: Period) -> DataFrame:
        """Return the snapshot's calls or recordings for a period."""
        return self.table(name, period)

    def family_size(self, name: str) -> int:
        """Return the number of underlying tables that make up a history table in the original source."""
        return self._origin.family_size(name)

    def _read(
        self,
        name: str,
        table_ref: DataFrame | None,
        schema: StructType,
        period: Period | None,
    ) -> DataFrame:
        return self._tables[name]


def table_path(folder: str, name: str) -> str:
    """Return the default path of a table in a data folder."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a full table from a data folder using its declared schema."""
    return ParquetSource(spark, folder).table(name)


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several full tables from a data folder, in the order given."""
    return [read_table(spark, folder, name) for name in names]


def _is_list(table_ref: Any) -> bool:
    return isinstance(table_ref, (list, tuple))
