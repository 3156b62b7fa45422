"""Parsing and formatting of call durations.

A duration may be stored as an integer, decimal, float or string. The functions branch on
`typeof`, which Spark constant-folds during planning, so only the branch for the actual type runs.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ringledger.functions.times import DAY, HOUR, MINUTE

# Placeholder used by all manifests for a missing call duration.
ZERO_DURATION = "00:00:00"

_DECIMAL_PATTERN = r"\A\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"
_INTEGER_PATTERN = r"\A\s*[+-]?\d{1,13}\s*\z"
_FORMATTED_DURATION_PATTERN = r"\A(-?\d+ days?, )?-?\d+:[0-5]\d:[0-5]\d\z"
_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
_BIGINT_LIMIT = 2.0**63


def floor_div(dividend: Column, divisor: int) -> Column:
    """Floor-divide an integer column. Correct for negative values and at the limits of the 64-bit range."""
    return F.call_function("div", dividend, F.lit(divisor)) - (
        dividend % divisor < 0
    ).cast("long")


def try_parse_seconds(duration: Column) -> Column:
    """Parse a number or decimal string as seconds, truncating toward zero. Return null if invalid or beyond 64 bits."""
    data_type = F.typeof(duration)
    value = duration.try_cast("double")
    is_parseable = (data_type != "string") | duration.cast("string").rlike(
        _DECIMAL_PATTERN
    )
    in_range = (value >= -_BIGINT_LIMIT) & (value < _BIGINT_LIMIT)
    return F.when(data_type.isin(*_INTEGER_TYPES), duration.cast("long")).when(
        is_parseable & in_range, value.try_cast("long")
    )


def parse_seconds(duration: Column) -> Column:
    """Like `try_parse_seconds`, but return 0 for null or unparseable input."""
    return F.coalesce(try_parse_seconds(duration), F.lit(0))


def duration_hms(seconds: Column) -> Column:
    """Format whole seconds as `HH:MM:SS`. Hours are floored (-1 is `-1:59:59`) and never wrap (`100:00:00`)."""
    hours = floor_div(seconds, HOUR)
    padding = F.when(hours.between(0, 9), "0").otherwise("")
    return F.concat(padding, hours.cast("string"), _format_minutes_and_seconds(seconds))


def duration_elapsed(duration: Column, strict: bool = True) -> Column:
    """Format a duration as `[D day[s], ]H:MM:SS`. Zero becomes `0:00:00` and null becomes `00:00:00`.

    Numeric values are truncated, but strings must be integers. Any other string fails the job, or
    returns null if `strict` is false.
    """
    text = duration.cast("string")
    is_parseable = (F.typeof(duration) != "string") | text.rlike(_INTEGER_PATTERN)
    seconds = duration.try_cast("long")
    on_invalid = (
        F.raise_error(F.concat(F.lit("unreadable call duration: "), text))
        if strict
        else None
    )
    return (
        F.when(duration.isNull(), ZERO_DURATION)
        .when(is_parseable & seconds.isNotNull(), _format_days_and_time(seconds))
        .otherwise(on_invalid)
    )


def duration_elapsed_or_zero(duration: Column, strict: bool = True) -> Column:
    """Like `duration_elapsed`, but also format numeric zero and the empty string as `00:00:00`."""
    is_string = F.typeof(duration) == "string"
    is_empty_or_zero = F.when(is_string, duration.cast("string") == "").otherwise(
        duration.try_cast("double") == 0
    )
    return F.when(is_empty_or_zero, ZERO_DURATION).otherwise(
        duration_elapsed(duration, strict)
    )


def read_duration(printed: Column) -> Column:
    """Parse a duration in any of the formats above into seconds. Any other string returns null."""
    time_parts = F.split(F.substring_index(printed, " ", -1), ":")
    days = F.when(printed.contains(" "), F.substring_index(printed, " ", 1)).otherwise(
        "0"
    )
    # Use decimals because a floored negative component can overflow 64 bits even when the total fits.
    floored_seconds = (
        days.try_cast("decimal(20)") * DAY
        + time_parts[0].try_cast("decimal(20)") * HOUR
    )
    total_seconds = floored_seconds + (
        time_parts[1].cast("long") * MINUTE + time_parts[2].cast("long")
    )
    return F.when(
        printed.rlike(_FORMATTED_DURATION_PATTERN), total_seconds.try_cast("long")
    )


def _format_days_and_time(seconds: Column) -> Column:
    days = floor_div(seconds, DAY)
    unit = F.when(F.abs(days) == 1, " day, ").otherwise(" days, ")
    prefix = F.when(days == 0, "").otherwise(F.concat(days.cast("string"), unit))
    hours = F.floor(F.pmod(seconds, DAY) / HOUR)
    return F.concat(prefix, hours.cast("string"), _format_minutes_and_seconds(seconds))


def _format_minutes_and_seconds(seconds: Column) -> Column:
    fields = F.floor(F.pmod(seconds, HOUR) / MINUTE), F.pmod(seconds, MINUTE)
    return F.concat(
        *(
            F.concat(F.lit(":"), F.lpad(field.cast("string"), 2, "0"))
            for field in fields
        )
    )
