"""Metrics view definitions. Each accepts either the stored table (decimals) or the published one (doubles)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, countDistinct, try_divide

from tradelake.functions.money import PRODUCT
from tradelake.functions.tiers import pnl_cohort, volume_tier
from tradelake.metrics.view import MetricsView


def fills_view(trader_daily: DataFrame) -> MetricsView:
    """Define trading activity metrics. Both sides are counted, so volume and trades are twice the market totals."""
    volume = _decimal_sum("volume_usd")
    taker_fills = F.sum("taker_fills")
    return MetricsView(
        trader_daily,
        time="trade_date",
        smallest_grain="day",
        dimensions={
            name: col(name) for name in ("trade_date", "base_symbol", "trader")
        },
        measures={
            "unique_traders": countDistinct("trader"),
            "total_trades": F.sum("trade_count"),
            "total_volume_usd": volume,
            "total_pnl": _decimal_sum("realized_pnl"),
            "total_fees": _decimal_sum("fees_paid"),
            "total_liquidations": F.sum("liquidations"),
            "avg_trade_size": try_divide(volume, F.sum("trade_count")),
            "taker_ratio": try_divide(taker_fills, taker_fills + F.sum("maker_fills")),
        },
        ratios=frozenset({"avg_trade_size", "taker_ratio"}),
    )


def traders_view(trader_summary: DataFrame) -> MetricsView:
    """Define lifetime trader metrics. Time ranges filter traders by their first trade date."""
    return MetricsView(
        trader_summary,
        time="first_trade_date",
        smallest_grain="day",
        dimensions={
            "cohort_week": col("cohort_week"),
            "volume_tier": volume_tier(col("volume_percentile")),
            "pnl_cohort": pnl_cohort(col("lifetime_pnl")),
        },
        measures={
            "trader_count": count("*"),
            "total_volume": _decimal_sum("lifetime_volume_usd"),
            "total_pnl": _decimal_sum("lifetime_pnl"),
            "total_fees": _decimal_sum("lifetime_fees"),
            "total_liquidations": F.sum("total_liquidations"),
            "avg_active_days": avg("active_days"),
            "avg_trade_size": avg("avg_trade_size_usd"),
        },
        ratios=frozenset({"avg_active_days", "avg_trade_size"}),
    )


def retention_view(cohort_retention: DataFrame) -> MetricsView:
    """Define cohort retention metrics. A cohort is counted once for each week in which it was active."""
    return MetricsView(
        cohort_retention,
        time="cohort_week",
        smallest_grain="week",
        dimensions={
            name: col(name) for name in ("cohort_week", "weeks_since_first_trade")
        },
        measures={
            "retained_traders": F.sum("retained_traders"),
            "cohort_size": F.sum("cohort_size"),
            "avg_retention_rate": avg("retention_rate"),
            "cohorts": countDistinct("cohort_week"),
        },
        ratios=frozenset({"avg_retention_rate"}),
    )


def _decimal_sum(column: str) -> Column:
    """Sum as decimal and cast to double, so offsetting amounts total exactly 0 and ties are preserved."""
    return F.sum(col(column).cast(PRODUCT)).cast("double")
