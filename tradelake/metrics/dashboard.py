"""Publish the trading overview dashboard: one materialized dataset per widget, built from the warehouse views."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tradelake.metrics import widgets
from tradelake.metrics.definitions import fills_view, retention_view, traders_view
from tradelake.metrics.view import MetricsView, TimeRange, melt
from tradelake.operators.rows import union_by_name
from tradelake.session import run_in_parallel
from tradelake.sources.table import materialize

METRICS_VIEWS = {
    "trader_daily": fills_view,
    "trader_summary": traders_view,
    "cohort_retention": retention_view,
}


class Widget(NamedTuple):
    """A widget's dataset and chart configuration.

    Each column in ``values`` is one series. If ``series`` is set, that column splits a single value column into series.
    """

    view: str
    dataset: Callable[[MetricsView, TimeRange], DataFrame]
    label: str
    values: Sequence[str]
    series: str | None = None


OVERVIEW = {
    "kpis": Widget(
        "trader_daily",
        widgets.kpi_comparison,
        "measure",
        ["current_value", "percent_change"],
    ),
    "sparklines": Widget(
        "trader_daily", widgets.kpi_sparklines, "trade_date", widgets.KPIS
    ),
    "daily_pnl": Widget("trader_daily", widgets.daily_pnl, "trade_date", ["total_pnl"]),
    "active_traders": Widget(
        "trader_daily", widgets.daily_active_traders, "trade_date", ["unique_traders"]
    ),
    "top_coins": Widget(
        "trader_daily",
        widgets.top_coin_series,
        "trade_date",
        ["total_volume_usd"],
        "base_symbol",
    ),
    "leaderboard": Widget(
        "trader_daily",
        widgets.coin_leaderboard,
        "base_symbol",
        widgets.LEADERBOARD_MEASURES,
    ),
    "volume_tiers": Widget(
        "trader_summary",
        widgets.traders_by_volume_tier,
        "volume_tier",
        ["trader_count"],
    ),
    "pnl_cohorts": Widget(
        "trader_summary", widgets.traders_by_pnl_cohort, "pnl_cohort", ["trader_count"]
    ),
    "retention": Widget(
        "cohort_retention",
        widgets.retention_curve,
        "weeks_since_first_trade",
        ["avg_retention_rate"],
    ),
}


def publish_overview(
    spark: SparkSession, root: str, time_range: TimeRange
) -> dict[str, DataFrame]:
    """Write each widget's dataset to ``<root>/<widget>`` and return the datasets by name.

    The warehouse views must be registered in the session.
    """
    views = {
        name: build_view(spark.table(name))
        for name, build_view in METRICS_VIEWS.items()
    }

    def publish_widget(name: str) -> DataFrame:
        widget = OVERVIEW[name]
        return materialize(
            widget.dataset(views[widget.view], time_range), f"{root}/{name}"
        )

    return dict(zip(OVERVIEW, run_in_parallel(spark, publish_widget, OVERVIEW)))


def combine_widget_datasets(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Union the widget datasets into one long-format table of ``widget``, ``label``, ``series`` and ``value``."""

    def to_long_format(name: str) -> DataFrame:
        widget = OVERVIEW[name]
        keys = [
            lit(name).alias("widget"),
            col(widget.label).cast("string").alias("label"),
        ]
        if widget.series is None:
            return melt(datasets[name], keys, widget.values, "series", "value")
        (value_column,) = widget.values
        return datasets[name].select(
            *keys, col(widget.series).alias("series"), col(value_column).alias("value")
        )

    return union_by_name(map(to_long_format, datasets))
