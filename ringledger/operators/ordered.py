"""Running aggregates, as-of joins and row numbering for groups of any size.

A window function sorts each group in a single task. These operators split a hot group into slices,
apply the window within each slice, and combine the results using one partial aggregate per slice.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ringledger.functions.times import MINUTE, floor_time, add_seconds, seconds_between
from ringledger.operators.relational import (
    count_by,
    filter_not_null,
    nulls_last_sort_key,
    sum_columns,
    union_tables,
)
from ringledger.operators.skew import (
    detect_hot_keys,
    estimate_salt_counts,
    lookup_join,
    salted_join,
    same_key_types,
    materialise_if_large,
)
from ringledger.storage.workspace import materialize

SLICE_SECONDS = MINUTE


class MergeableAggregate(NamedTuple):
    """An aggregate function paired with a null-safe function that combines two partial results."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


SUM = MergeableAggregate(
    F.sum, lambda left, right: F.coalesce(left + right, left, right)
)
MIN = MergeableAggregate(F.min, F.least)
MAX = MergeableAggregate(F.max, F.greatest)


class Timeline(NamedTuple):
    """Partitioning and time ordering for a window. Keys and times must not be null.

    `hot` is the predicate from `detect_hot_keys`; matching groups are split into one-minute slices.
    Rows with the same timestamp always share a slice, so pre-aggregate duplicates. `ties` breaks ties
    between them. If `time` is not a timestamp, provide `slices`: an integer that is non-decreasing in `time`.
    """

    keys: Sequence[str]
    time: str
    hot: Column | None
    ties: Sequence[str | Column] = ()
    latest_first: bool = False
    slices: Column | None = None


def with_running_aggregate(
    df: DataFrame,
    timeline: Timeline,
    output_col: str,
    agg: MergeableAggregate,
    value: Column,
    inclusive: bool = True,
) -> DataFrame:
    """Add a running aggregate of `value` in timeline order, including the current row if `inclusive`."""
    keys, is_hot = list(timeline.keys), timeline.hot
    direction = F.desc if timeline.latest_first else F.asc
    order_by = [direction(timeline.time), *timeline.ties]
    if is_hot is None:
        return df.withColumn(
            output_col,
            agg.aggregate(value).over(preceding_window(keys, order_by, inclusive)),
        )

    slice_keys = [*keys, "_slice"]
    epoch_minutes = F.floor(
        seconds_between(F.expr("TIMESTAMP_NTZ '1970-01-01'"), F.col(timeline.time))
        / SLICE_SECONDS
    )
    slice_id = epoch_minutes if timeline.slices is None else timeline.slices
    sliced = df.withColumn("_slice", F.when(is_hot, slice_id).otherwise(0))
    slice_aggs = (
        sliced.filter(is_hot)
        .groupBy(*slice_keys)
        .agg(agg.aggregate(value).alias("_total"))
    )
    prior_slices = preceding_window(keys, [direction("_slice")], inclusive=False)
    prefix_aggs = slice_aggs.select(
        *slice_keys, agg.aggregate(F.col("_total")).over(prior_slices).alias("_carried")
    )
    local = sliced.withColumn(
        "_local",
        agg.aggregate(value).over(preceding_window(slice_keys, order_by, inclusive)),
    )
    combined = agg.combine(F.col("_carried"), F.col("_local"))
    return local.join(prefix_aggs, slice_keys, "left").select(
        *df.columns, combined.alias(output_col)
    )


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    on: Sequence[str],
    time_col: str,
    event_time_col: str,
    forward: bool = False,
    strict: bool = False,
    keys_from: Sequence[DataFrame] = (),
) -> DataFrame:
    """Left join each row to the latest event with the same key at or before the row's timestamp.

    `forward` matches the earliest event at or after that timestamp instead, and `strict` excludes
    exact timestamp matches. Ties between events go to the smallest by their remaining columns, nulls
    last. Rows with a null key or timestamp are dropped. The inputs are unioned and sorted by time,
    which avoids a many-to-many join. Both are computed once and materialized unless they are small.
    Given `keys_from`, cheap DataFrames containing their keys, they are materialized only if a key is hot.
    """
    keys = list(on)
    event_cols = [
        event_time_col,
        *(name for name in events.columns if name not in (*keys, event_time_col)),
    ]
    probes = filter_not_null(df, *keys, time_col).withColumn("_at", F.col(time_col))
    event_structs = filter_not_null(events, *keys, event_time_col).select(
        *keys,
        F.col(event_time_col).alias("_at"),
        nulls_last_sort_key(*event_cols).alias("_event"),
    )
    unioned = probes.unionByName(event_structs, allowMissingColumns=True)
    unioned = unioned if keys_from else materialise_if_large(unioned)
    all_keys = filter_not_null(union_tables(keys_from or [unioned], keys), *keys)
    is_hot = (
        detect_hot_keys(all_keys, keys) if same_key_types(df, events, keys) else None
    )
    # Probe rows have a null `_event`, so null ordering determines whether they match events at the same timestamp.
    tiebreaker = F.desc_nulls_first("_event") if strict else F.desc_nulls_last("_event")
    timeline = Timeline(keys, "_at", is_hot, [tiebreaker], latest_first=forward)

    if is_hot is None:
        matched = _as_of_join_unsliced(unioned, timeline)
    else:
        unioned = materialize(unioned) if keys_from else unioned
        non_hot_matches = _as_of_join_unsliced(unioned.filter(~is_hot), timeline)
        matched = non_hot_matches.unionByName(
            _as_of_join_sliced(unioned.filter(is_hot), timeline)
        )
    return matched.select(*df.columns, *(f"_match.{name}" for name in event_cols))


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    gap_seconds: int,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Merge each key's spans that are at most `gap_seconds` apart, summing `sum_cols`.

    Spans that start in the same `gap_seconds` time bucket always merge, so they are pre-aggregated.
    The window then processes only one row per bucket, even for a hot key.
    """
    agg_exprs = [
        F.min(start_col).alias(start_col),
        F.max(end_col).alias(end_col),
        *sum_columns(*sum_cols),
    ]
    buckets = spans.groupBy(
        *keys, floor_time(F.col(start_col), gap_seconds).alias("_stretch")
    ).agg(*agg_exprs)
    merge_cutoff = add_seconds(
        F.max(end_col).over(preceding_window(keys, [start_col], inclusive=False)),
        gap_seconds,
    )
    flagged = buckets.withColumn("_opens", F.col(start_col) > merge_cutoff)
    sessionized = flagged.withColumn(
        "_number", F.count_if("_opens").over(preceding_window(keys, [start_col]))
    )
    return sessionized.groupBy(*keys, "_number").agg(*agg_exprs).drop("_number")


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number per key using a distributed sort. Keys must be non-null and low-cardinality, e.g. days.

    Rows are range-partitioned, sorted and materialized, and numbering continues from one partition to
    the next. Only one offset per shuffle partition plus one per key is collected and broadcast.
    """
    sort_cols = [*keys, *order_by]
    range_keys = [*keys, "_range"]
    partitioned = df.withColumn("_origin", F.spark_partition_id()).repartitionByRange(
        *sort_cols, "_origin"
    )
    indexed = materialize(
        partitioned.sortWithinPartitions(*sort_cols).select(
            *df.columns,
            F.spark_partition_id().alias("_range"),
            F.monotonically_increasing_id().alias("_place"),
        )
    )
    range_stats = indexed.groupBy(*range_keys).agg(
        F.count("*").alias("_rows"), F.max("_place").alias("_last")
    )
    range_stats = range_stats.toArrow().sort_by("_range")
    running_counts, offsets = Counter(), []
    for stats in range_stats.to_pylist():
        key = tuple(stats[column] for column in keys)
        running_counts[key] += stats["_rows"]
        offsets.append(running_counts[key] - stats["_last"])
    offsets_df = df.sparkSession.createDataFrame(
        range_stats.append_column("_offset", pa.array(offsets, pa.int64()))
    )
    return indexed.join(F.broadcast(offsets_df), range_keys).select(
        *df.columns, F.expr("_place + _offset").alias(output_col)
    )


def rank_descending(
    df: DataFrame, keys: Sequence[str], score_col: str, output_col: str
) -> DataFrame:
    """Add the SQL `RANK` per key by descending `score_col`, which should be low-cardinality, such as a count.

    Only a key's distinct scores are sorted in one task. The input is read twice, so materialize it first if expensive.
    """
    score_counts = count_by(df, [*keys, score_col], "_rows")
    higher_count = F.sum("_rows").over(
        preceding_window(keys, [F.desc(score_col)])
    ) - F.col("_rows")
    ranks = score_counts.select(*keys, score_col, (higher_count + 1).alias(output_col))
    return lookup_join(df, ranks, [*keys, score_col], "inner").select(
        *df.columns, output_col
    )


def preceding_window(
    keys: Sequence[str], order_by: Sequence[str | Column], inclusive: bool = True
) -> WindowSpec:
    """Return a window over all preceding rows in the group, including the current row if `inclusive`."""
    frame_end = Window.currentRow if inclusive else -1
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )


def trailing_days_window(keys: Sequence[str], date_col: str, days: int) -> WindowSpec:
    """Return a rolling window of `days` calendar days per group, ending on the current row's date."""
    return (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date(date_col))
        .rangeBetween(1 - days, Window.currentRow)
    )


def _as_of_join_unsliced(unioned: DataFrame, timeline: Timeline) -> DataFrame:
    direction = F.desc if timeline.latest_first else F.asc
    window = preceding_window(timeline.keys, [direction("_at"), *timeline.ties])
    matched = unioned.withColumn(
        "_match", F.last("_event", ignorenulls=True).over(window)
    )
    return matched.filter(F.isnull("_event")).drop("_event")


def _as_of_join_sliced(unioned: DataFrame, timeline: Timeline) -> DataFrame:
    """Compute the match once per distinct key and timestamp, then join it back to the probe rows."""
    join_keys = [*timeline.keys, "_at"]
    is_probe = F.isnull("_event")
    deduped = materialize(
        unioned.groupBy(*join_keys, is_probe.alias("_probe")).agg(
            F.min("_event").alias("_event")
        )
    )
    matched = with_running_aggregate(
        deduped,
        timeline,
        "_match",
        MIN if timeline.latest_first else MAX,
        F.col("_event"),
    )
    probes = unioned.filter(is_probe).drop("_event")
    lookup = matched.filter("_probe").select(*join_keys, "_match")
    return salted_join(
        probes,
        lookup,
        join_keys,
        "inner",
        left_salts=estimate_salt_counts(probes, join_keys),
    )
