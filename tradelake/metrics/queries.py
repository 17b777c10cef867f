"""Metrics and dashboard reports computed from raw perp fills, without a prebuilt warehouse.

The time range defaults to the last 30 days, including today.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tradelake.defaults import LOOKBACK_DAYS, today
from tradelake.functions.utc import is_between_days
from tradelake.metrics import widgets
from tradelake.metrics.dashboard import combine_widget_datasets, publish_overview
from tradelake.metrics.definitions import fills_view, retention_view, traders_view
from tradelake.metrics.view import MetricsView, TimeRange
from tradelake.models.cohorts import cohort_retention
from tradelake.models.staging import conform_fills, stage_fills
from tradelake.models.traders import (
    trader_daily,
    trader_lifetimes,
    trader_summary,
    with_volume_percentile,
)
from tradelake.operators.rows import union_by_name
from tradelake.plans.warehouse import Warehouse
from tradelake.session import checkpoint, new_checkpoint_path
from tradelake.sources.catalog import SourceLike
from tradelake.sources.reader import read_dataset


def overview_dashboard(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    time_range: TimeRange | None = None,
) -> DataFrame:
    """Write the dashboard's three tables and its widget datasets to ``target`` and return all widget values."""
    target = target or new_checkpoint_path(spark, "overview")
    warehouse = Warehouse(spark, target)
    warehouse.build(
        stage_fills(read_dataset(spark, source, "perp_fills")),
        trader_daily=trader_daily,
    )
    daily = warehouse.table("trader_daily").read()
    warehouse.build(
        daily, trader_summary=trader_summary, cohort_retention=cohort_retention
    )
    warehouse.expose_views()
    return combine_widget_datasets(
        publish_overview(spark, f"{target}/widgets", _time_range_or_default(time_range))
    )


def fills_metrics(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute all activity measures by day, week and month: overall, by symbol and by trader."""
    view = _load_fills_view(spark, source)
    return view.breakdowns(
        list(view.measures), ["base_symbol", "trader"], ["day", "week", "month"]
    )


def trader_metrics(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute all trader measures by cohort week, volume tier and PnL cohort."""
    view = traders_view(trader_summary(_load_trader_daily(spark, source)))
    return view.query(list(view.measures), list(view.dimensions))


def retention_metrics(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute retention measures by cohort week, by weeks since first trade, and overall."""
    view = retention_view(checkpoint(_load_cohort_retention(spark, source)))
    measures = ["retained_traders", "cohort_size", "avg_retention_rate"]
    groupings = {name: [name] for name in view.dimensions} | {"all": []}
    results = (
        view.query(measures, keys).withColumn("dimension", lit(name))
        for name, keys in groupings.items()
    )
    return union_by_name(results).select("dimension", *view.dimensions, *measures)


def percent_of_total(
    spark: SparkSession, source: SourceLike, dimension: str = "base_symbol"
) -> DataFrame:
    """Compute the share of total by ``dimension`` for each activity measure, excluding averages and ratios."""
    view = _load_fills_view(spark, source)
    return view.percent_of_total(
        [name for name in view.measures if name not in view.ratios], dimension
    )


def kpi_comparison(
    spark: SparkSession,
    source: SourceLike,
    last_day: date | None = None,
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Compare the four KPIs for the ``days`` days ending on ``last_day`` with the previous period."""
    current = TimeRange.ending(last_day or today(), days)
    return widgets.kpi_comparison(
        _load_fills_view(spark, source, TimeRange.ending(current.last, 2 * days)),
        current,
    )


def kpi_sparklines(
    spark: SparkSession, source: SourceLike, time_range: TimeRange | None = None
) -> DataFrame:
    """Return daily volume, active traders, realised PnL and liquidations."""
    return widgets.kpi_sparklines(
        *_load_fills_view_with_range(spark, source, time_range)
    )


def daily_pnl(
    spark: SparkSession, source: SourceLike, time_range: TimeRange | None = None
) -> DataFrame:
    """Return daily realised PnL summed across all traders."""
    return widgets.daily_pnl(*_load_fills_view_with_range(spark, source, time_range))


def daily_active_traders(
    spark: SparkSession, source: SourceLike, time_range: TimeRange | None = None
) -> DataFrame:
    """Count the distinct wallets that traded each day."""
    time_range = _time_range_or_default(time_range)
    fills_with_duplicates = conform_fills(
        read_dataset(spark, source, "perp_fills").filter(is_between_days(*time_range))
    )
    return widgets.daily_active_traders(fills_view(fills_with_duplicates), time_range)


def top_coin_series(
    spark: SparkSession, source: SourceLike, time_range: TimeRange | None = None
) -> DataFrame:
    """Return daily volume for the top five symbols by total volume."""
    return widgets.top_coin_series(
        *_load_fills_view_with_range(spark, source, time_range)
    )


def coin_leaderboard(
    spark: SparkSession, source: SourceLike, time_range: TimeRange | None = None
) -> DataFrame:
    """Return the top ten symbols by volume, with their trade and unique trader counts."""
    return widgets.coin_leaderboard(
        *_load_fills_view_with_range(spark, source, time_range)
    )


def traders_by_volume_tier(
    spark: SparkSession, source: SourceLike, time_range: TimeRange | None = None
) -> DataFrame:
    """Count traders who first traded in the range by volume tier. Tiers are computed over all traders."""
    volumes = trader_lifetimes(_load_trader_daily(spark, source)).select(
        "trader", "first_trade_date", "lifetime_volume_usd"
    )
    return widgets.traders_by_volume_tier(
        traders_view(with_volume_percentile(volumes)),
        _time_range_or_default(time_range),
    )


def traders_by_pnl_cohort(
    spark: SparkSession, source: SourceLike, time_range: TimeRange | None = None
) -> DataFrame:
    """Count traders who first traded in the range by PnL cohort."""
    return widgets.traders_by_pnl_cohort(
        traders_view(trader_lifetimes(_load_trader_daily(spark, source))),
        _time_range_or_default(time_range),
    )


def retention_curve(
    spark: SparkSession, source: SourceLike, time_range: TimeRange | None = None
) -> DataFrame:
    """Return average retention by weeks since first trade for cohorts that started in the range."""
    return widgets.retention_curve(
        retention_view(_load_cohort_retention(spark, source)),
        _time_range_or_default(time_range),
    )


def _time_range_or_default(time_range: TimeRange | None) -> TimeRange:
    return time_range or TimeRange.ending(today(), LOOKBACK_DAYS)


def _load_fills_view_with_range(
    spark: SparkSession, source: SourceLike, time_range: TimeRange | None
) -> tuple[MetricsView, TimeRange]:
    time_range = _time_range_or_default(time_range)
    return _load_fills_view(spark, source, time_range), time_range


def _load_trader_daily(
    spark: SparkSession, source: SourceLike, time_range: TimeRange | None = None
) -> DataFrame:
    fills = read_dataset(spark, source, "perp_fills")
    if time_range:
        # Filter on the raw timestamp for predicate pushdown; a filter on the derived date is not pushed down.
        fills = fills.filter(is_between_days(*time_range))
    return trader_daily(stage_fills(fills))


def _load_fills_view(
    spark: SparkSession, source: SourceLike, time_range: TimeRange | None = None
) -> MetricsView:
    return fills_view(_load_trader_daily(spark, source, time_range))


def _load_cohort_retention(spark: SparkSession, source: SourceLike) -> DataFrame:
    return cohort_retention(conform_fills(read_dataset(spark, source, "perp_fills")))
