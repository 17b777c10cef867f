"""Join rows to time periods with a hash join on the day, avoiding a range join that tests every period."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    unix_date,
    unix_millis,
)

from tradelake.functions.utc import DAY, MILLISECOND


def join_to_periods(
    df: DataFrame, periods: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Join each row to every period where ``start_ms < timestamp <= end_ms``.

    The periods are broadcast, so they must be about as small as a calendar table. Join keys are clamped to the
    range of ``days``, which limits how many rows an open-ended or very long period explodes into.
    """
    first_day, last_day = (
        unix_date(lit(bound_fn(days, default=None)).cast("date"))
        for bound_fn in (min, max)
    )

    def to_day_key(millis: Column) -> Column:
        return least(
            greatest(floor(millis / (DAY // MILLISECOND)), first_day), last_day
        )

    start_ms = col("start_ms")
    end_ms = col("end_ms")
    event_ms = unix_millis("timestamp")
    periods_by_day = periods.withColumn(
        "_day", explode(sequence(to_day_key(start_ms), to_day_key(end_ms)))
    )
    joined = df.withColumn("_day", to_day_key(event_ms)).join(
        broadcast(periods_by_day), "_day"
    )
    return joined.filter((event_ms > start_ms) & (event_ms <= end_ms)).drop(
        "_day", "start_ms", "end_ms"
    )
