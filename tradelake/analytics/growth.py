"""Trader acquisition, retention and churn metrics for venues and builders (front ends).

Fills are pre-aggregated to each trader's active days or weeks before the first shuffle, so per-trader
window partitions contain at most one row per calendar day.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_min,
    array_union,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    lead,
    least,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from tradelake.functions.fills import fill_value
from tradelake.functions.money import exact_sum
from tradelake.functions.utc import date_sequence, week_start, utc_day
from tradelake.operators.rows import deduplicate_fills


def growth_accounting(fills: DataFrame) -> DataFrame:
    """Count active, new, retained, resurrected and churned traders per venue and week."""
    week, weeks = col("week"), col("weeks")
    is_active = array_contains(weeks, week)
    was_active = array_contains(weeks, date_sub(week, 7))
    is_new = week == array_min(weeks)
    segments = {
        "active_traders": is_active,
        "new_traders": is_new,
        "retained_traders": is_active & was_active,
        "resurrected_traders": is_active & ~was_active & ~is_new,
        "churned_traders": ~is_active,
    }
    # Include each active week and the following week, when the trader may have churned.
    candidate_weeks = array_union(
        weeks, transform(weeks, lambda active_week: date_add(active_week, 7))
    )
    counts = (
        fills.groupBy("dex", "address")
        .agg(collect_set(week_start(utc_day())).alias("weeks"))
        .withColumn("week", explode(candidate_weeks))
        .groupBy("dex", "week")
        .agg(*(count_if(condition).alias(name) for name, condition in segments.items()))
    )
    return _fill_missing_periods(counts, "week", 7, list(segments))


def rolling_active_traders(
    fills: DataFrame, windows: Sequence[int] = (7, 30)
) -> DataFrame:
    """Compute exact distinct trader counts per venue, daily and over the trailing ``windows`` (in days).

    Each active day emits an entry event, and an exit event at window expiry or the trader's next active day,
    whichever is first. Cumulative sums of these events give every window without a distinct count per day.
    """
    active_days = fills.select("dex", "address", utc_day().alias("day")).distinct()
    next_day = lead("day").over(Window.partitionBy("dex", "address").orderBy("day"))
    events = {"entries": col("day")} | {
        f"exits_{n}": least(date_add("day", n), "next_day") for n in windows
    }
    counts = (
        active_days.withColumn("next_day", next_day)
        .withColumns(events)
        .unpivot(["dex"], list(events), "move", "trade_date")
        .groupBy("dex", "trade_date")
        .agg(*(count_if(col("move") == event).alias(event) for event in events))
    )
    dex_window = Window.partitionBy("dex").orderBy("trade_date")
    return (
        _fill_missing_periods(counts, "trade_date", 1, list(events))
        .select(
            "dex",
            "trade_date",
            col("entries").alias("active_1d"),
            *(
                F.sum(col("entries") - col(f"exits_{n}"))
                .over(dex_window)
                .alias(f"active_{n}d")
                for n in windows
            ),
        )
        .withColumn("stickiness", try_divide("active_1d", f"active_{max(windows)}d"))
    )


def builder_revenue(fills: DataFrame) -> DataFrame:
    """Compute weekly volume, fees, new traders and share of total volume per builder."""
    week = week_start(utc_day()).alias("week")
    deduped_fills = deduplicate_fills(
        fills, "builder", "builder_fee", week, fill_value().alias("volume_usd")
    )
    # Fills without a builder only contribute to the weekly total, so they are not grouped by trader.
    customer = when(col("builder").isNotNull(), col("address")).alias("customer")
    first_week = F.min("week").over(Window.partitionBy("builder", "customer"))
    return (
        deduped_fills.groupBy("builder", customer, "week")
        .agg(
            count("*").alias("fill_count"),
            F.sum("volume_usd").alias("volume_usd"),
            F.sum("builder_fee").alias("builder_fees"),
        )
        .withColumn("is_new", col("week") == first_week)
        .groupBy("builder", "week")
        .agg(
            F.sum("fill_count").alias("fill_count"),
            count("*").alias("traders"),
            count_if("is_new").alias("new_traders"),
            F.sum("volume_usd").alias("volume_usd"),
            exact_sum(zeroifnull("builder_fees")).alias("builder_fees"),
        )
        .withColumn(
            "volume_share",
            try_divide(
                "volume_usd", F.sum("volume_usd").over(Window.partitionBy("week"))
            ),
        )
        .dropna(subset="builder")
    )


def _fill_missing_periods(
    counts: DataFrame, period: str, step_days: int, columns: Sequence[str]
) -> DataFrame:
    """Fill each venue's missing periods with zeros, up to the last period in which ``columns[0]`` is positive."""
    dex_window = Window.partitionBy("dex")
    last_active_period = F.max(when(col(columns[0]) > 0, col(period))).over(dex_window)
    gap_end = date_sub(lead(period).over(dex_window.orderBy(period)), step_days)
    return (
        counts.withColumns(
            {"counted": col(period), "until": least(gap_end, last_active_period)}
        )
        .filter(col("counted") <= col("until"))
        .withColumn(period, explode(date_sequence("counted", "until", step_days)))
        .select(
            "dex",
            period,
            *(
                when(col(period) == col("counted"), col(name)).otherwise(0).alias(name)
                for name in columns
            ),
        )
    )
