"""Daily and lifetime aggregates per trader.

Fills are first reduced to one row per day, trader and symbol, using partial aggregation before the shuffle.
This limits downstream skew: even the busiest wallet has at most one row per day and symbol.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    avg,
    col,
    collect_set,
    count,
    count_if,
    size,
    try_divide,
)

from tradelake.functions.money import TOTAL
from tradelake.functions.tiers import pnl_bucket
from tradelake.functions.utc import week_start
from tradelake.operators.ranking import with_ntile

DAILY_KEY = ("trade_date", "trader", "base_symbol")


def trader_daily(staged: DataFrame) -> DataFrame:
    """Aggregate staged fills by day, trader and symbol across all venues."""
    totals = staged.groupBy(*DAILY_KEY).agg(
        count("*").alias("trade_count"),
        F.sum("volume_usd").alias("volume_usd"),
        F.sum("realized_pnl").alias("realized_pnl"),
        F.sum("fee").alias("fees_paid"),
        count_if("is_liquidation").alias("liquidations"),
        count_if(col("side") == "buy").alias("buys"),
        count_if(col("side") == "sell").alias("sells"),
        count_if("crossed").alias("taker_fills"),
        count_if(~col("crossed")).alias("maker_fills"),
    )
    return _finalize_daily(totals)


def merge_daily_aggregates(partials: DataFrame) -> DataFrame:
    """Merge partial ``trader_daily`` aggregates computed from disjoint sets of fills."""
    additive_cols = [
        name
        for name in partials.columns
        if name not in (*DAILY_KEY, "avg_trade_size_usd")
    ]
    return _finalize_daily(
        partials.groupBy(*DAILY_KEY).agg(
            *(F.sum(name).alias(name) for name in additive_cols)
        )
    )


def trader_lifetimes(daily: DataFrame) -> DataFrame:
    """Compute lifetime metrics per trader.

    ``avg_trade_size_usd`` is the mean of the daily averages and is not weighted by trade count.
    """
    return daily.groupBy("trader").agg(
        week_start(F.min("trade_date")).alias("cohort_week"),
        F.min("trade_date").alias("first_trade_date"),
        size(collect_set("trade_date")).cast("long").alias("active_days"),
        F.sum("trade_count").alias("total_trades"),
        F.sum("volume_usd").alias("lifetime_volume_usd"),
        F.sum("realized_pnl").alias("lifetime_pnl"),
        F.sum("fees_paid").alias("lifetime_fees"),
        F.sum("liquidations").alias("total_liquidations"),
        F.sum("taker_fills").alias("total_taker_fills"),
        F.sum("maker_fills").alias("total_maker_fills"),
        avg("avg_trade_size_usd").alias("avg_trade_size_usd"),
    )


def with_volume_percentile(lifetimes: DataFrame) -> DataFrame:
    """Add each trader's exact ``volume_percentile``, from 1 (lowest volume) to 100 (highest)."""
    order_by = [asc_nulls_last("lifetime_volume_usd"), asc("trader")]
    return with_ntile(lifetimes, order_by, 100, "volume_percentile")


def trader_summary(daily: DataFrame) -> DataFrame:
    """Compute lifetime metrics per trader, with the volume percentile used to identify power users."""
    return with_volume_percentile(trader_lifetimes(daily))


def pnl_distribution(activity: DataFrame) -> DataFrame:
    """Summarise traders by bucket of lifetime PnL before fees, from daily aggregates or staged fills."""
    traders = activity.groupBy("trader").agg(
        F.sum("realized_pnl").alias("pnl"), F.sum("volume_usd").alias("volume_usd")
    )
    return traders.groupBy(pnl_bucket(col("pnl")).alias("pnl_bucket")).agg(
        count("*").alias("trader_count"),
        F.sum("volume_usd").alias("bucket_volume_usd"),
        try_divide(F.sum("pnl").cast("double"), count("pnl")).alias("avg_pnl"),
        F.min("pnl").alias("min_pnl"),
        F.max("pnl").alias("max_pnl"),
    )


def _finalize_daily(totals: DataFrame) -> DataFrame:
    return totals.select(
        *DAILY_KEY,
        "trade_count",
        "volume_usd",
        col("realized_pnl").cast(TOTAL),
        col("fees_paid").cast(TOTAL),
        "liquidations",
        "buys",
        "sells",
        (col("volume_usd").cast("double") / col("trade_count")).alias(
            "avg_trade_size_usd"
        ),
        "taker_fills",
        "maker_fills",
    )
