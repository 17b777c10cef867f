"""Datasets for the trading overview widgets, each computed from a metrics view and a time range."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    broadcast,
    col,
    desc,
    lit,
)

from tradelake.functions.tiers import PNL_COHORTS, VOLUME_TIERS, labels
from tradelake.metrics.view import MetricsView, TimeRange
from tradelake.operators.ranking import top_n_overall

KPIS = ("total_volume_usd", "unique_traders", "total_pnl", "total_liquidations")
LEADERBOARD_MEASURES = ("total_volume_usd", "total_trades", "unique_traders")


def kpi_comparison(fills: MetricsView, time_range: TimeRange) -> DataFrame:
    """Compare each KPI with the previous period."""
    return fills.compare(KPIS, time_range)


def kpi_sparklines(fills: MetricsView, time_range: TimeRange) -> DataFrame:
    """Return the KPIs by day."""
    return fills.query(KPIS, ["trade_date"], time_range=time_range)


def daily_pnl(fills: MetricsView, time_range: TimeRange) -> DataFrame:
    """Return realised PnL by day."""
    return fills.query(["total_pnl"], ["trade_date"], time_range=time_range)


def daily_active_traders(fills: MetricsView, time_range: TimeRange) -> DataFrame:
    """Count distinct traders by day."""
    return fills.query(["unique_traders"], ["trade_date"], time_range=time_range)


def coin_leaderboard(
    fills: MetricsView,
    time_range: TimeRange,
    n: int = 10,
    measures: Sequence[str] = LEADERBOARD_MEASURES,
) -> DataFrame:
    """Return the top ``n`` symbols ranked by the first measure."""
    symbols = fills.query(measures, ["base_symbol"], time_range=time_range)
    return top_n_overall(symbols, [desc(measures[0]), asc_nulls_last("base_symbol")], n)


def top_coin_series(fills: MetricsView, time_range: TimeRange, n: int = 5) -> DataFrame:
    """Return daily volume for the top ``n`` symbols by total volume over the range."""
    top_symbols = coin_leaderboard(fills, time_range, n, ["total_volume_usd"])
    top_symbols = top_symbols.select("rank", col("base_symbol").alias("leader"))
    return (
        fills.query(
            ["total_volume_usd"], ["trade_date", "base_symbol"], time_range=time_range
        )
        .join(broadcast(top_symbols), col("base_symbol").eqNullSafe(col("leader")))
        .select("trade_date", "base_symbol", "rank", "total_volume_usd")
    )


def traders_by_volume_tier(traders: MetricsView, time_range: TimeRange) -> DataFrame:
    """Count traders who first traded in the range by volume tier, lowest tier first."""
    return _count_traders_by_tier(
        traders, time_range, "volume_tier", "tier_order", labels(VOLUME_TIERS[::-1])
    )


def traders_by_pnl_cohort(traders: MetricsView, time_range: TimeRange) -> DataFrame:
    """Count traders who first traded in the range by PnL cohort, largest loss first."""
    return _count_traders_by_tier(
        traders, time_range, "pnl_cohort", "band_order", labels(PNL_COHORTS)
    )


def retention_curve(retention: MetricsView, time_range: TimeRange) -> DataFrame:
    """Return average retention by age for cohorts in the range, excluding cohort weeks with no active traders."""
    curve = retention.query(
        ["cohorts", "avg_retention_rate"],
        ["weeks_since_first_trade"],
        time_range=time_range,
    )
    return curve.orderBy("weeks_since_first_trade")


def _count_traders_by_tier(
    traders: MetricsView,
    time_range: TimeRange,
    tier_col: str,
    order_col: str,
    ordered_labels: list[str],
) -> DataFrame:
    counts = traders.query(["trader_count"], [tier_col], time_range=time_range)
    return counts.select(
        tier_col,
        array_position(lit(ordered_labels), col(tier_col)).alias(order_col),
        "trader_count",
    ).orderBy(order_col)
