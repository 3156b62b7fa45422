"""Column expressions for wall-clock timestamps.

Call timestamps have no time zone. Spark's `date_format`, `date_trunc` and `timestamp_diff` convert such values
through the session time zone, which shifts times inside a daylight-saving gap, so they are avoided here.
"""

from collections.abc import Iterable
from datetime import date, datetime, time, timedelta
from typing import NamedTuple
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE, HOUR, DAY = 60, 3_600, 86_400

# yyyy-MM-dd HH:mm:ss from year 1 onward, with a space or `T` separator and up to six fractional digits.
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?\z"
)


class Period(NamedTuple):
    """A half-open interval `[start, end)` of wall-clock time. An `end` of `datetime.max` means unbounded."""

    start: datetime
    end: datetime

    @classmethod
    def of_days(cls, first: date, last: date | None = None) -> "Period":
        """Create a period covering one full day, or all days from `first` to `last` inclusive."""
        if last is not None and last < first:
            raise ValueError(f"the last day, {last}, comes before the first, {first}")
        return cls(
            datetime.combine(first, time.min),
            add_seconds_clamped(datetime.combine(last or first, time.min), DAY),
        )

    @property
    def last_day(self) -> date:
        """The last date that overlaps the period."""
        return (self.end - timedelta.resolution).date()

    def days(self) -> list[date]:
        """Return the dates that overlap the period, in ascending order."""
        return list(
            map(
                date.fromordinal,
                range(self.start.toordinal(), self.last_day.toordinal() + 1),
            )
        )


def add_seconds_clamped(moment: datetime, seconds: float) -> datetime:
    """Add seconds, clamping to `datetime.min` and `datetime.max` so that sentinel dates do not overflow."""
    return moment + max(
        datetime.min - moment, min(timedelta(seconds=seconds), datetime.max - moment)
    )


def neighbouring_days(days: Iterable[date], before: int, after: int) -> set[date]:
    """Return each date with its `before` preceding and `after` following days, clamped to the valid date range."""
    day_starts = [datetime.combine(day, time.min) for day in days]
    return {
        add_seconds_clamped(start, offset * DAY).date()
        for start in day_starts
        for offset in range(-before, after + 1)
    }


def day_literal(day: date) -> Column:
    """Build a date literal from a string, because `F.lit` fails on dates before year 1000."""
    return F.lit(day.isoformat()).cast("date")


def to_local_time(instant: Column, zone: str) -> Column:
    """Convert an instant to wall-clock time in `zone`, regardless of the session time zone."""
    utc = F.expr("TIMESTAMP_NTZ '1970-01-01'") + F.expr(
        "INTERVAL 1 MICROSECOND"
    ) * F.unix_micros(instant)
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def to_utc_period(period: Period, zone: str) -> Period:
    """Return the UTC period covering a wall-clock period in `zone`, allowing for daylight-saving gaps and overlaps."""
    starts, ends = (
        [
            add_seconds_clamped(
                moment,
                -ZoneInfo(zone).utcoffset(moment.replace(fold=fold)).total_seconds(),
            )
            for fold in (0, 1)
        ]
        for moment in period
    )
    return Period(min(starts), max(ends))


def timestamp_ntz_literal(moment: datetime) -> Column:
    """Build a `timestamp_ntz` literal. `F.lit` alone would interpret the value in the system time zone."""
    if moment.tzinfo is not None:
        raise ValueError(
            f"expected a wall-clock time without a zone, got {moment.isoformat()}"
        )
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def to_calendar_date(moment: Column | str) -> Column:
    """Return the calendar date of a timestamp."""
    return F.to_date(moment)


def start_of_day(day: Column) -> Column:
    """Convert a date to a `timestamp_ntz` at midnight."""
    return day.cast("timestamp_ntz")


def report_window(as_of: Column, days_back: int) -> Column:
    """Return the reporting day for a run on `as_of`, as a struct of `report_day`, `window_start` and `window_end`."""
    day = F.date_sub(as_of, days_back)
    return F.struct(
        day.alias("report_day"),
        start_of_day(day).alias("window_start"),
        start_of_day(F.date_add(day, 1)).alias("window_end"),
    )


def add_seconds(moment: Column, seconds: Column | int) -> Column:
    """Add a whole number of seconds to a timestamp."""
    return moment + F.lit(seconds).cast("interval second")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the time from `start` to `end`, truncated to whole seconds."""
    return (end - start).cast("long")


def second_of_day(moment: Column) -> Column:
    """Return the number of whole seconds since midnight."""
    return seconds_between(start_of_day(to_calendar_date(moment)), moment)


def floor_time(moment: Column, step_seconds: int) -> Column:
    """Round a timestamp down to a multiple of `step_seconds` since midnight."""
    elapsed = second_of_day(moment)
    return add_seconds(
        start_of_day(to_calendar_date(moment)), elapsed - elapsed % step_seconds
    )


def date_key(day: Column) -> Column:
    """Format a date as `yyyyMMdd`."""
    return F.replace(day.cast("string"), F.lit("-"), F.lit(""))


def format_timestamp(moment: Column) -> Column:
    """Format a timestamp or date as `yyyy-MM-dd HH:mm:ss`. Null becomes empty and other types are cast to string."""
    data_type = F.typeof(moment)
    text = moment.cast("string")
    formatted = (
        F.when(data_type.startswith("timestamp"), F.substring_index(text, ".", 1))
        .when(data_type == "date", F.concat(text, F.lit(" 00:00:00")))
        .otherwise(text)
    )
    return F.coalesce(formatted, F.lit(""))


def timestamp_text(moment: Column) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss`, with exactly six fractional digits unless all are zero."""
    text = moment.cast("string")
    return F.when(
        text.contains("."), F.rpad(text, F.instr(text, ".") + 6, "0")
    ).otherwise(text)


def format_utc_offset(instant: Column, zone: str) -> Column:
    """Format the UTC offset of `zone` at an instant, e.g. `+05:30`, including seconds only if non-zero."""
    offset_seconds = seconds_between(
        to_local_time(instant, "UTC"), to_local_time(instant, zone)
    )
    abs_offset = F.abs(offset_seconds)
    text = F.format_string(
        "%02d:%02d:%02d",
        F.floor(abs_offset / HOUR),
        F.floor(abs_offset / MINUTE) % 60,
        abs_offset % 60,
    )
    return F.concat(
        F.when(offset_seconds < 0, "-").otherwise("+"),
        F.regexp_replace(text, r":00\z", ""),
    )


def parse_timestamp(text: Column) -> Column:
    """Strictly parse `yyyy-MM-dd HH:mm:ss[.ffffff]` with a space or `T` separator. Invalid input returns null."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
