"""Skew-resistant running aggregates and as-of joins over each key's history.

A window partitioned by market or wallet sends a hot key's entire history to one task. These operators split
each history into short time slices that are processed independently and share only one summary row per slice.
A window partition holds at most one slice of a key, or one row for each of its slices.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_first,
    col,
    desc_nulls_last,
    explode,
    first,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from tradelake.functions.utc import MILLISECOND, bucket_start, shift_timestamp
from tradelake.operators.rows import deduplicate_by_key, union_by_name

SLICE_WIDTH = timedelta(minutes=5)

Combine = Callable[[Column | str], Column]


class RunningAggregate(NamedTuple):
    """An aggregate over a key's rows whose frame ends at ``last_row``, an offset from the current row.

    ``combine`` must give the same result when applied to its own partial aggregates, as sum, min and max do.
    """

    combine: Combine
    value: Column
    last_row: int

    def carried_in(self, name: str, key_window: WindowSpec) -> Column:
        """Return a slice's carry-in value: the aggregate of earlier slices, or of all slices for an unbounded frame."""
        last_slice = self.last_row if self.last_row == Window.unboundedFollowing else -1
        return self.combine(name).over(
            key_window.rowsBetween(Window.unboundedPreceding, last_slice)
        )

    def finished(self, name: str, slice_window: WindowSpec) -> Column:
        """Return the final aggregate within a slice whose first row holds the carry-in value."""
        if self.last_row == Window.unboundedFollowing:
            return first(name).over(
                slice_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )
        return self.combine(name).over(
            slice_window.rowsBetween(Window.unboundedPreceding, self.last_row)
        )


def preceding_agg(combine: Combine, value: Column) -> RunningAggregate:
    """Define an aggregate over the key's preceding rows, which is null for the first row."""
    return RunningAggregate(combine, value, -1)


def cumulative_agg(combine: Combine, value: Column) -> RunningAggregate:
    """Define an aggregate over the key's preceding rows and the current row."""
    return RunningAggregate(combine, value, Window.currentRow)


def overall_agg(combine: Combine, value: Column) -> RunningAggregate:
    """Define an aggregate over all of the key's rows."""
    return RunningAggregate(combine, value, Window.unboundedFollowing)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_width: timedelta = SLICE_WIDTH,
    sort: bool = False,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per named running aggregate, partitioned by ``keys`` and ordered by ``order_by``.

    The first ``order_by`` column must be a timestamp and the rest are tiebreakers. With ``sort``, the output
    is sorted by ``keys`` and ``order_by``, reusing the shuffle that groups the slices.
    """
    input_cols = {name: agg.value for name, agg in aggregates.items()}
    sliced = df.withColumns(
        {**input_cols, "_slice": bucket_start(order_by[0], slice_width)}
    )

    key_window = Window.partitionBy(*keys).orderBy("_slice")
    carry_in = (
        sliced.groupBy(*keys, "_slice")
        .agg(*(agg.combine(name).alias(name) for name, agg in aggregates.items()))
        .withColumns(
            {name: agg.carried_in(name, key_window) for name, agg in aggregates.items()}
        )
        .withColumn("_carried", lit(True))
    )

    combined = union_by_name([sliced, carry_in])
    if sort:
        combined = combined.repartitionByRange(*keys, "_slice")
    slice_order = [desc_nulls_last("_carried"), *order_by]
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*slice_order)
    result = combined.withColumns(
        {name: agg.finished(name, slice_window) for name, agg in aggregates.items()}
    )
    if sort:
        result = result.orderBy(*keys, "_slice", *slice_order)
    return result.filter(col("_carried").isNull()).drop("_slice", "_carried")


def distinct_by_slice(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Drop exact duplicates within each key and time slice. See ``with_running_aggregates`` for ``order_by``.

    ``distinct`` hash-partitions on all columns. Partitioning by slice co-locates a key's adjacent rows, which
    share many values, so this shuffle and the next compress better. Duplicates are only removed after the shuffle.
    """
    sliced = df.withColumn(
        "_slice", bucket_start(order_by[0], SLICE_WIDTH)
    ).repartition(*keys, "_slice")
    other_cols = [name for name in sliced.columns if name not in order_by]
    return deduplicate_by_key(sliced, [*order_by, *other_cols]).drop("_slice")


def asof_join(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    max_age: timedelta,
) -> DataFrame:
    """Join each row to the ``latest`` history row for its key at or before ``time_col``.

    ``history`` has the keys, a ``timestamp`` and value columns, which break ties in column order.
    ``latest`` is a struct of the non-key columns, or null if there is no match within ``max_age``.
    Only one shuffle is needed: a history row still valid when the next slice starts is replicated to that slice.
    """
    width = max(SLICE_WIDTH, 4 * max_age)
    target_slices = array(
        *(
            bucket_start(ts, width)
            for ts in ("timestamp", shift_timestamp("timestamp", max_age))
        )
    )
    events = history.select(
        *keys,
        col("timestamp").alias(time_col),
        struct("timestamp", *_value_columns(history, keys)).alias("latest"),
        explode(array_distinct(target_slices)).alias("_slice"),
    )
    probes = df.withColumns(
        {"_slice": bucket_start(time_col, width), "_probe": lit(True)}
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(
        time_col, asc_nulls_first("_probe")
    )
    latest = F.max("latest").over(
        slice_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    within_max_age = shift_timestamp("latest.timestamp", max_age) >= col(time_col)
    return (
        union_by_name([probes, events])
        .withColumn("latest", latest)
        .filter("_probe")
        .select(*df.columns, when(within_max_age, col("latest")).alias("latest"))
    )


def range_sums(
    ranges: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Add to each of the distinct ``ranges`` the sums of its key's history from ``start_col`` to ``end_col`` inclusive.

    ``history`` has the keys, a ``timestamp`` and the columns to sum. An empty range sums to 0.
    Each sum is the difference of two prefix sums, so the cost is independent of range length
    and overlap.
    """
    value_cols = _value_columns(history, keys)
    boundaries = array(
        struct(
            shift_timestamp(start_col, -MILLISECOND).alias("timestamp"),
            lit(False).alias("_is_end"),
        ),
        struct(col(end_col).alias("timestamp"), lit(True).alias("_is_end")),
    )
    prefix_sums = with_running_aggregates(
        union_by_name([ranges.select("*", inline(boundaries)), history]),
        keys,
        ["timestamp", "_is_end"],
        **{name: cumulative_agg(F.sum, zeroifnull(name)) for name in value_cols},
    )
    sums = (
        F.sum(when(col("_is_end"), col(name)).otherwise(-col(name))).alias(name)
        for name in value_cols
    )
    return prefix_sums.dropna(subset="_is_end").groupBy(*ranges.columns).agg(*sums)


def _value_columns(history: DataFrame, keys: Sequence[str]) -> list[str]:
    return [name for name in history.columns if name not in (*keys, "timestamp")]
