"""Forecast next week's call volume per campaign and hour, for staffing."""

from collections import Counter
from datetime import date, timedelta
from statistics import median

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.functions.calls import call_day
from ringledger.functions.times import HOUR, start_of_day, add_seconds
from ringledger.operators.relational import count_by, filter_not_null
from ringledger.plans.defaults import FIRST_SCORED_DAY
from ringledger.sources.tables import read_table
from ringledger.storage.workspace import materialize

# Each campaign's hourly profile is smoothed towards the global profile, which is weighted as this many calls.
GLOBAL_PRIOR_WEIGHT = 200

# Maximum lookback for weekday volumes, so a placeholder date does not add centuries of zero-volume days.
CALENDAR_DAYS = 364


def forecast_volume(
    calls: DataFrame, first_day: date, horizon_days: int = 7
) -> DataFrame:
    """Return hourly forecast and actual counts for `horizon_days` days from `first_day`, fitted on earlier calls.

    A single campaign-hour is too sparse to estimate directly. The forecast is therefore the global
    median volume for that weekday, times the campaign's share of all calls, times the hour's share of
    the campaign's daily volume.
    """
    valid_calls = filter_not_null(calls, "campid", "callstartdate")
    counts = materialize(
        count_by(
            valid_calls,
            ["campid", call_day(), F.hour("callstartdate").alias("hour")],
            "actual_calls",
        )
    )
    history = counts.filter(F.col("call_day") < first_day)
    weekday_share, global_hourly_share = _compute_global_seasonality(history, first_day)

    hourly_sums = [
        F.expr(f"sum(if(hour = {hour}, actual_calls, 0))") for hour in range(24)
    ]
    campaign_totals = history.groupBy("campid").agg(
        F.sum("actual_calls").alias("calls"), F.array(*hourly_sums).alias("by_hour")
    )
    forecast_dates = F.sequence(
        F.lit(first_day), F.lit(first_day + timedelta(days=horizon_days - 1))
    )
    campaign_hours = campaign_totals.select(
        "campid", "calls", F.posexplode("by_hour").alias("hour", "calls_in_hour")
    )
    hourly_share = (
        F.col("calls_in_hour") + GLOBAL_PRIOR_WEIGHT * global_hourly_share
    ) / (F.col("calls") + GLOBAL_PRIOR_WEIGHT)
    return (
        campaign_hours.withColumn("call_day", F.explode(forecast_dates))
        .join(
            counts.filter(F.col("call_day") >= first_day),
            ["campid", "call_day", "hour"],
            "left",
        )
        .select(
            "campid",
            add_seconds(start_of_day(F.col("call_day")), F.col("hour") * HOUR).alias(
                "hour_start"
            ),
            F.coalesce("actual_calls", F.lit(0)).alias("actual_calls"),
            (F.col("calls") * weekday_share * hourly_share).alias("forecast_calls"),
        )
    )


def hourly_volume_forecast(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Return one week of forecast and actual call counts per campaign and hour."""
    return forecast_volume(read_table(spark, data_dir, "calls"), first_day)


def _compute_global_seasonality(
    history: DataFrame, first_day: date
) -> tuple[Column, Column]:
    """Return the median daily share of all historical calls for `call_day`'s weekday, and their share in `hour`."""
    calls_by_day, calls_by_hour = Counter(), Counter()
    for day, hour, call_count in (
        history.groupBy("call_day", "hour").sum("actual_calls").collect()
    ):
        calls_by_day[day] += call_count
        calls_by_hour[hour] += call_count
    total_calls = max(calls_by_day.total(), 1)
    # Zero-fill days without calls, from the first call on. Unobserved weekdays fall back to the median of all days.
    day_offsets = [(first_day - day).days for day in calls_by_day]
    lookback_days = max(
        (offset for offset in day_offsets if offset <= CALENDAR_DAYS), default=1
    )
    daily_volumes = {
        day: calls_by_day[day]
        for day in (
            first_day - timedelta(days=offset) for offset in range(1, lookback_days + 1)
        )
    }
    weekday_volumes = [
        [
            call_count
            for day, call_count in daily_volumes.items()
            if day.weekday() == weekday
        ]
        for weekday in range(7)
    ]
    weekday_shares = [
        median(volumes or daily_volumes.values()) / total_calls
        for volumes in weekday_volumes
    ]
    hourly_shares = [calls_by_hour[hour] / total_calls for hour in range(24)]
    return F.get(F.lit(weekday_shares), F.weekday("call_day")), F.get(
        F.lit(hourly_shares), F.col("hour")
    )
