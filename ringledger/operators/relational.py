"""Projections, filters, unions, deduplication and sorting, with SQL semantics for nulls and duplicates."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringledger.functions.text import quoted_name
from ringledger.functions.times import (
    Period,
    to_calendar_date,
    to_utc_period,
    to_local_time,
    timestamp_ntz_literal,
)


def project_layout(
    df: DataFrame, columns: Mapping[str, Column], keep: Sequence[str] = ()
) -> DataFrame:
    """Select `columns` in order as strings, with nulls as empty strings, followed by the `keep` columns unchanged."""
    projected = df.select(*columns.values(), *keep).toDF(*columns, *keep)
    return projected.selectExpr(
        *(f"nvl(string({name}), '') AS {name}" for name in map(quoted_name, columns)),
        *keep,
    )


def with_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Add literal columns, such as the vendor label."""
    return df.withColumns({name: F.lit(value) for name, value in values.items()})


def with_placeholders(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add empty-string columns that a downstream layout requires but no source populates."""
    return with_constants(df, dict.fromkeys(columns, ""))


def filter_time_range(
    df: DataFrame, column: str, start: datetime, end: datetime
) -> DataFrame:
    """Filter to the half-open interval [`start`, `end`). An `end` of `datetime.max` means no upper bound."""
    filtered = df.filter(F.col(column) >= timestamp_ntz_literal(start))
    return (
        filtered
        if end == datetime.max
        else filtered.filter(F.col(column) < timestamp_ntz_literal(end))
    )


def with_local_time(
    df: DataFrame, column: str, timezone: str, period: Period | None = None
) -> DataFrame:
    """Convert a timestamp column to local time in `timezone`, optionally filtering to a local-time `period`."""
    if period is None:
        return df.withColumn(column, to_local_time(F.col(column), timezone))
    # Predicates on the raw timestamp can be pushed down to the scan; those on the converted value cannot.
    start, end = (
        F.lit(f"{bound.isoformat()}Z").cast("timestamp")
        for bound in to_utc_period(period, timezone)
    )
    prefiltered = (
        df.filter(F.col(column).between(start, end))
        if date.min < period.last_day < date.max
        else df
    )
    return filter_time_range(
        with_local_time(prefiltered, column, timezone), column, *period
    )


def filter_on_day(df: DataFrame, column: str, day: date) -> DataFrame:
    """Filter to one calendar day, using a range to allow predicate pushdown."""
    return filter_time_range(df, column, *Period.of_days(day))


def filter_in(df: DataFrame, column: str, values: Iterable[object]) -> DataFrame:
    """Keep rows where `column` exactly matches one of `values`; nulls are dropped."""
    return df.filter(F.col(column).isin(*values))


def filter_not_equal(df: DataFrame, column: str, value: object) -> DataFrame:
    """Drop rows where `column` equals `value` or is null."""
    return df.filter(F.col(column) != value)


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all `columns` are non-null. Unlike `dropna`, this is pushed down to the scan."""
    return df.filter(reduce(operator.and_, map(F.isnotnull, columns)))


def union_tables(
    tables: Sequence[DataFrame], columns: Sequence[str], position: str | None = None
) -> DataFrame:
    """Union `columns` across tables, keeping duplicates. `position` names a column for the source table's index."""
    dfs = [table.select(*columns) for table in tables]
    if position:
        dfs = [
            df.select(F.lit(index).alias(position), "*") for index, df in enumerate(dfs)
        ]
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def nulls_last_sort_key(*columns: str) -> Column:
    """Build a struct that sorts by `columns` in order, nulls last, so that `min` can select a whole row."""
    field_pairs = [
        (F.isnull(name).alias(f"_no_{name}"), F.col(name)) for name in columns
    ]
    return F.struct(*(field for pair in field_pairs for field in pair))


def distinct_on(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by key, keeping the smallest row by `order_by` and then by the remaining columns, nulls last.

    Uses an aggregate rather than a window, so a hot key is reduced to one row per task before the shuffle.
    """
    sort_cols = [
        *order_by,
        *(name for name in df.columns if name not in (*keys, *order_by)),
    ]
    if not sort_cols:
        return df.distinct()
    if len(sort_cols) == 1:
        return (
            df.groupBy(*keys)
            .agg(F.min(sort_cols[0]).alias(sort_cols[0]))
            .select(*df.columns)
        )
    deduped = df.groupBy(*keys).agg(
        F.min(nulls_last_sort_key(*sort_cols)).alias("_best")
    )
    return deduped.select(
        *(name if name in keys else f"_best.{name}" for name in df.columns)
    )


def count_by(df: DataFrame, keys: Sequence[str | Column], output_col: str) -> DataFrame:
    """Return one row per key, with its row count in `output_col`."""
    return df.groupBy(*keys).agg(F.count("*").alias(output_col))


def record_count(df: DataFrame) -> DataFrame:
    """Return a single-row DataFrame with the row count, including duplicates."""
    return count_by(df, [], "record_count")


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in columns]


def sort_by_start(df: DataFrame, column: str = "callstartdate") -> DataFrame:
    """Sort by the raw start timestamp, including fractional seconds, with nulls last."""
    return df.orderBy(F.asc_nulls_last(column))


def collect_distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Collect the distinct dates in ascending order. The result is bounded by the date range, not the row count."""
    days = filter_not_null(df, column).select(to_calendar_date(column)).distinct()
    return sorted(day for (day,) in days.collect())
