"""UTC date and time helpers. They use epoch arithmetic, so results do not depend on the session time zone."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    date_from_unix_date,
    datediff,
    floor,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_millis,
    timestamp_seconds,
    transform,
    trunc,
    unix_date,
    unix_millis,
)

MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

GRAINS = ("day", "week", "month", "quarter", "year")

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
# The origin is a Monday so that weekly buckets start on Mondays.
_BUCKET_ORIGIN = datetime(2000, 1, 3, tzinfo=UTC)


def epoch_millis(moment: datetime) -> int:
    """Convert a datetime to epoch milliseconds. Naive datetimes are treated as UTC."""
    return (moment.replace(tzinfo=moment.tzinfo or UTC) - _EPOCH) // MILLISECOND


def instant(moment: datetime) -> Column:
    """Convert a datetime to a timestamp literal. Naive datetimes are treated as UTC."""
    return timestamp_millis(lit(epoch_millis(moment)))


def millis_to_utc_day(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date(floor(millis / (DAY // MILLISECOND)).cast("int"))


def utc_day(timestamp: Column | str = "timestamp") -> Column:
    """Return the UTC date of a timestamp."""
    return millis_to_utc_day(unix_millis(timestamp))


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp at the start of a UTC date."""
    return timestamp_seconds(unix_date(day).cast("long") * (DAY // SECOND))


def is_between_days(start_date: date, end_date: date) -> Column:
    """Check that ``timestamp`` is within an inclusive UTC date range. Supports predicate pushdown."""
    return (col("timestamp") >= utc_midnight(lit(start_date))) & is_on_or_before_day(
        end_date
    )


def is_on_or_before_day(day: date) -> Column:
    """Check that ``timestamp`` is on or before a UTC date. Supports predicate pushdown."""
    return col("timestamp") < utc_midnight(lit(day + DAY))


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return trunc(day, "week")


def weeks_between(start_date: Column | str, end_date: Column | str) -> Column:
    """Return the number of whole weeks between two dates."""
    return floor(datediff(end_date, start_date) / 7)


def period_start(day: Column, grain: str) -> Column:
    """Truncate a date to the given grain: day, week, month, quarter or year."""
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}; choose from {', '.join(GRAINS)}")
    return day if grain == "day" else trunc(day, grain)


def explode_periods(day: Column, grains: Sequence[str]) -> Column:
    """Explode each row into one row per grain, with ``grain`` and ``period`` columns."""
    periods = (
        struct(lit(grain).alias("grain"), period_start(day, grain).alias("period"))
        for grain in grains
    )
    return inline(array(*periods))


def bucket_start(timestamp: Column | str, width: timedelta) -> Column:
    """Floor a timestamp to the start of its fixed-width bucket."""
    if width < MILLISECOND:
        raise ValueError("a bucket must be at least one millisecond wide")
    millis = unix_millis(timestamp)
    return timestamp_millis(
        millis - pmod(millis - epoch_millis(_BUCKET_ORIGIN), width // MILLISECOND)
    )


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    """Shift a timestamp by a fixed duration, unaffected by daylight saving time."""
    return timestamp_millis(unix_millis(timestamp) + offset // MILLISECOND)


def date_sequence(
    start_date: Column | str, end_date: Column | str, step_days: int = 1
) -> Column:
    """Return an array of dates from ``start_date`` to ``end_date`` inclusive."""
    epoch_days = sequence(unix_date(start_date), unix_date(end_date), lit(step_days))
    return transform(epoch_days, lambda epoch_day: date_from_unix_date(epoch_day))
