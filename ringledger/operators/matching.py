"""Join recordings to calls. Their only shared key is the account code, which is not unique on either side."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.functions.times import to_calendar_date
from ringledger.operators.relational import filter_not_null
from ringledger.operators.skew import fits_broadcast, lookup_join, many_to_many_join
from ringledger.storage.workspace import materialize

# Join key that links a call and a recording to the same manifest entry.
ACCOUNT_DAY_KEY = ("accountcode", "report_day")


class MatchResult(NamedTuple):
    """Matched recording-call pairs, and a DataFrame with all their keys that is cheap to rescan."""

    pairs: DataFrame
    keys_from: DataFrame


def match_recordings(recordings: DataFrame, calls: DataFrame) -> DataFrame:
    """Return one row per recording-call pair with the same account code and `report_day`.

    A call at 23:59 whose recording is logged at 00:01 is not matched on either day.
    """
    return many_to_many_join(
        with_report_day(calls, "callstartdate"),
        with_report_day(recordings, "eventdate"),
        ACCOUNT_DAY_KEY,
    )


def match_for_lookups(
    recordings: DataFrame, calls: DataFrame, omit: Sequence[str] = ()
) -> MatchResult:
    """Run `match_recordings` and prepare the pairs for downstream lookups, such as by phone or agent.

    Unless both tables are small enough to broadcast, the pairs are materialized so that hot key detection
    scans one of their columns instead of the calls. `omit` lists recording columns that are not needed
    downstream; they are neither shuffled nor materialized.
    """
    pairs = match_recordings(recordings, calls).drop(*omit)
    if fits_broadcast(calls) and fits_broadcast(recordings):
        return MatchResult(pairs, keys_from=calls)
    materialized = materialize(pairs, compression="zstd")
    return MatchResult(materialized, keys_from=materialized.select(*calls.columns))


def with_report_day(df: DataFrame, timestamp_col: str) -> DataFrame:
    """Drop rows with a null account code or timestamp, and add the timestamp's date as `report_day`."""
    return filter_not_null(df, "accountcode", timestamp_col).withColumn(
        "report_day", to_calendar_date(timestamp_col)
    )


def flag_matches(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    flag_col: str,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add `flag_col`, which is true if the join key exists in `lookup`. Never duplicates rows; null keys give false."""
    lookup_keys = lookup.select(*on).distinct().withColumn(flag_col, F.lit(True))
    return lookup_join(df, lookup_keys, on, keys_from=keys_from).withColumn(
        flag_col, F.isnotnull(flag_col)
    )
