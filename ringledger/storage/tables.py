"""Parquet tables with atomic writes, so an interrupted job cannot leave partial data.

Overwriting Parquet in place deletes the old files before the new ones are written. Here each write
creates a new folder that is committed by a single rename, and nothing is ever overwritten.
"""

from collections import Counter
from collections.abc import Collection, Iterable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from ringledger.functions.times import day_literal, to_calendar_date
from ringledger.operators.skew import fits_broadcast, bloom_prefilter
from ringledger.storage.files import Location, literal_path

Day = date | None

MAX_LOADS_PER_DAY = 8
RETIRED_FOLDER = "_retired"

_ADDS, _REPLACES = "add", "replace"
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def publish_table(rows: DataFrame, path: str) -> DataFrame:
    """Atomically write a plain Parquet table to a path that does not exist yet, and read it back."""
    target = Location(rows.sparkSession, path)
    if target.exists():
        raise FileExistsError(f"{target} already exists")
    with target.parent.staging() as staging:
        rows.write.parquet(str(staging / "table"))
        (staging / "table").move_to(target)
    return rows.sparkSession.read.schema(rows.schema).parquet(literal_path(path))


def append_day_partitions(
    rows: DataFrame, path: str, day_column: str, label: str
) -> None:
    """Append rows to a plain Parquet table partitioned as `<day_column>=<date>/load=<label>/`.

    Each day is committed atomically, and a retry with the same label adds only the missing days.
    """
    table = Location(rows.sparkSession, path)
    with table.staging() as staging:
        staged = staging / "days"
        rows.hint("rebalance", day_column).write.partitionBy(day_column).parquet(
            str(staged)
        )
        for partition in staged.names():
            if (
                partition.startswith(f"{day_column}=")
                and not (table / partition / f"load={label}").exists()
            ):
                (table / partition).make_folder()
                (staged / partition).move_to(table / partition / f"load={label}")


class _Load(NamedTuple):
    number: int
    kind: str
    label: str

    @classmethod
    def parse(cls, folder_name: str) -> "_Load":
        number, kind, label = folder_name.removeprefix("load=").split("-", 2)
        return cls(int(number), kind, label)

    @property
    def name(self) -> str:
        return f"load={self.number:010d}-{self.kind}-{self.label}"


class DayPartitionedTable:
    """A table partitioned as `load=<n>/day=<date>/`, so each day can be read, appended to or replaced independently.

    Rows are partitioned by the date of `time_column`; if it is null or not set, the day is None.
    Loads with a `label` are idempotent, so they are safe to retry. The table supports a single
    writer and any number of concurrent readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        time_column: str | None = None,
    ):
        self._spark = spark
        self._folder = Location(spark, path)
        self._schema = schema
        self._dated_by = time_column
        self._days_by_load: dict[_Load, list[Day]] = {}

    def read(
        self, days: Collection[Day] | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows for the given days, or for all days by default.

        If `keys`, a DataFrame with a subset of the columns, is given, large scans are Bloom-filtered on
        it. A few non-matching rows may remain.
        """
        return self._scan(self._current(days), keys).select(*self._schema.names)

    def read_load(self, label: str) -> DataFrame:
        """Read the rows written by the load with this label."""
        return self._scan(self._slices(self._labelled(label))).select(
            *self._schema.names
        )

    def read_except(
        self,
        label: str,
        days: Collection[Day] | None = None,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        """Like `read`, but exclude the rows written by the load with this label."""
        other_partitions = [
            (load, day) for load, day in self._current(days) if load.label != label
        ]
        return self._scan(other_partitions, keys).select(*self._schema.names)

    def days(self, label: str | None = None) -> set[Day]:
        """Return all days ever written, or only those written by the load with this label."""
        return {
            day
            for _, day in self._slices(
                self._loads() if label is None else self._labelled(label)
            )
        }

    def days_loaded_with(self, day: Day) -> set[Day]:
        """Return all days written by the loads that contain this day's current rows."""
        return {
            loaded_day
            for _, loaded_day in self._slices(load for load, _ in self._current([day]))
        }

    def has_load(self, label: str) -> bool:
        """Return whether a load with this label has been committed."""
        return bool(self._labelled(label))

    def append(self, rows: DataFrame, label: str = "") -> None:
        """Append rows to their day partitions."""
        self._commit(rows, _ADDS, label)

    def replace_days(
        self, rows: DataFrame, days: Collection[Day] = (), label: str = ""
    ) -> None:
        """Replace the day partitions present in `rows`, and truncate any others listed in `days`."""
        self._commit(rows, _REPLACES, label, days)

    def compact(self, days: Collection[Day] | None = None) -> None:
        """Compact the given days, or all days by default, into a single load with the same rows."""
        self.replace_days(self.read(days), self.days() if days is None else days)

    def tidy(self, next_label: str) -> None:
        """Auto-compact a streaming sink to keep reads cheap. Call before each micro-batch, with that batch's label.

        Days spread over at least `MAX_LOADS_PER_DAY` loads are compacted. Superseded loads move to `_retired`
        to keep listings short, but only at the next compaction, giving in-flight readers time to finish.
        """
        if self.has_load(next_label):
            return
        load_counts = Counter(day for _, day in self._current(None))
        days_to_compact = [
            day for day, count in load_counts.items() if count >= MAX_LOADS_PER_DAY
        ]
        if days_to_compact:
            (self._folder / RETIRED_FOLDER).make_folder()
            for unused_load in (
                Location(self._spark, path) for path in self.unused_loads()
            ):
                unused_load.move_to(self._folder / RETIRED_FOLDER / unused_load.name)
            self._days_by_load.clear()
            self.compact(days_to_compact)

    def unused_loads(self) -> list[str]:
        """Return the paths of fully superseded loads. The table never deletes them, but a retention job may."""
        active_loads = {load for load, _ in self._current(None)}
        return [
            str(self._folder / load.name)
            for load in self._loads()[:-1]
            if load not in active_loads
        ]

    def _commit(
        self, rows: DataFrame, kind: str, label: str, days: Collection[Day] = ()
    ) -> None:
        if label and self.has_load(label):
            return
        loads = self._loads()
        load = _Load(loads[-1].number + 1 if loads else 1, kind, label)
        day = (
            to_calendar_date(self._dated_by)
            if self._dated_by
            else F.lit(None).cast("date")
        )
        # Clamp partition dates to the range that Python's `date` supports.
        min_day = day_literal(date.min)
        max_day = day_literal(date.max)
        day = F.when(day < min_day, min_day).when(day > max_day, max_day).otherwise(day)
        dated_df = rows.select(*self._schema.names, day.alias("day"))
        # Rebalancing keeps the file count per day low while splitting days that are too large for one task.
        rebalanced_df = (
            dated_df.hint("rebalance", "day") if self._dated_by else dated_df
        )
        with self._folder.staging() as staging:
            staged = staging / "load"
            rebalanced_df.write.partitionBy("day").parquet(str(staged))
            for replaced_day in days:
                (staged / _day_partition_name(replaced_day)).make_folder()
            staged.move_to(self._folder / load.name)

    def _loads(self) -> list[_Load]:
        return [
            _Load.parse(name)
            for name in self._folder.names()
            if name.startswith("load=")
        ]

    def _labelled(self, label: str) -> list[_Load]:
        return [load for load in self._loads() if load.label == label]

    def _slices(self, loads: Iterable[_Load]) -> list[tuple[_Load, Day]]:
        partitions = []
        for load in loads:
            if load not in self._days_by_load:
                names = (self._folder / load.name).names()
                self._days_by_load[load] = [
                    _parse_day_partition(name)
                    for name in names
                    if name.startswith("day=")
                ]
            partitions.extend((load, day) for day in self._days_by_load[load])
        return partitions

    def _current(self, days: Collection[Day] | None) -> list[tuple[_Load, Day]]:
        """Return the active (load, day) partitions, from the latest load back to each day's last replacement."""
        active_partitions, replaced_days = [], set()
        for load, day in self._slices(reversed(self._loads())):
            if day not in replaced_days and (days is None or day in days):
                active_partitions.append((load, day))
                if load.kind == _REPLACES:
                    replaced_days.add(day)
        return active_partitions

    def _scan(
        self, partitions: Sequence[tuple[_Load, Day]], keys: DataFrame | None = None
    ) -> DataFrame:
        if not partitions:
            null_columns = (
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self._schema
            )
            return (
                self._spark.range(0)
                .select(*null_columns, F.lit("").alias("load"))
                .limit(0)
            )
        paths = [
            literal_path(self._folder / load.name / _day_partition_name(day))
            for load, day in partitions
        ]
        df = (
            self._spark.read.schema(self._schema)
            .option("basePath", str(self._folder))
            .parquet(*paths)
        )
        return (
            df
            if keys is None or fits_broadcast(df)
            else bloom_prefilter(df, keys, keys.columns)
        )


class KeyedTable(DayPartitionedTable):
    """A merge-on-read `DayPartitionedTable` with one row per `key`.

    Upserts write only the changes, and reads return the latest version of each key. If set,
    `time_column` must be part of the key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        time_column: str | None = None,
    ):
        if time_column and time_column not in key:
            raise ValueError(f"{time_column} must be part of the key")
        super().__init__(
            spark,
            path,
            StructType([*schema, StructField("_live", BooleanType())]),
            time_column,
        )
        self._columns, self._key = schema.names, list(key)

    def read(
        self, days: Collection[Day] | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the current row per key for the given days, or for all days. `keys` may contain only key columns."""
        partitions = self._current(days)
        df = self._scan(partitions, keys)
        # Keys are unique within a load, so deduplication is needed only when several loads wrote the same day.
        if len(partitions) > len({day for _, day in partitions}):
            value_columns = [
                name for name in self._schema.names if name not in self._key
            ]
            latest_df = df.groupBy(*self._key).agg(
                F.max_by(F.struct(*value_columns), "load").alias("_newest")
            )
            df = latest_df.select(*self._key, "_newest.*")
        return df.filter("_live").select(*self._columns)

    def upsert(
        self, rows: DataFrame, label: str = "", replacing: DataFrame | None = None
    ) -> None:
        """Insert or update `rows`, which must be unique by key.

        `replacing` holds the existing rows being superseded. Those whose key is missing from `rows`
        are deleted in the same commit, and unchanged rows are not rewritten.
        """
        changes_df = rows.select(*self._columns, F.lit(True).alias("_live"))
        if replacing is not None:
            combined_df = changes_df.unionByName(
                replacing.withColumn("_live", F.lit(False))
            )
            is_new = F.col("_live")
            values = F.struct(
                *(name for name in self._columns if name not in self._key)
            )
            comparison_df = combined_df.groupBy(*self._key).agg(
                F.max(F.when(is_new, values)).alias("_new"),
                F.max(F.when(~is_new, values)).alias("_old"),
            )
            diff_df = comparison_df.filter("_new IS DISTINCT FROM _old")
            changes_df = diff_df.select(
                *self._key, "_new.*", F.isnotnull("_new").alias("_live")
            )
        self.append(changes_df, label)

    def replace_days(
        self, rows: DataFrame, days: Collection[Day] = (), label: str = ""
    ) -> None:
        """Replace entire day partitions with `rows`, which must be unique by key."""
        super().replace_days(rows.withColumn("_live", F.lit(True)), days, label)


def _day_partition_name(day: Day) -> str:
    return f"day={day or _NULL_PARTITION_VALUE}"


def _parse_day_partition(folder_name: str) -> Day:
    value = folder_name.removeprefix("day=")
    return None if value == _NULL_PARTITION_VALUE else date.fromisoformat(value)
