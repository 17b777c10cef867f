"""Entry points that read datasets from a source and run each analytics query."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tradelake.analytics import (
    execution,
    flows,
    growth,
    holdings,
    liquidations,
    network,
    performance,
    sketches,
    structure,
    valuation,
)
from tradelake.functions.utc import HOUR
from tradelake.session import run_in_parallel
from tradelake.sources.catalog import SNAPSHOT_DATASETS, Source, SourceLike
from tradelake.sources.reader import read_dataset, read_datasets, read_latest_snapshot
from tradelake.sources.table import materialize


def growth_accounting(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count new, retained, resurrected and churned perp traders per venue and week."""
    return growth.growth_accounting(read_dataset(spark, source, "perp_fills"))


def rolling_active_traders(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute exact 1-day, 7-day and 30-day active perp trader counts for every day of each venue's history."""
    return growth.rolling_active_traders(read_dataset(spark, source, "perp_fills"))


def builder_revenue(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Aggregate weekly volume, fees and new traders per builder (a front end that routes orders)."""
    return growth.builder_revenue(read_dataset(spark, source, "fills"))


def fee_revenue(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Aggregate daily fees and rebates in USD per venue, and count fees with no known price."""
    return flows.fee_revenue(read_dataset(spark, source, "fills"))


def funding_flows(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute the funding earned or paid by longs and shorts in each market between snapshot dates."""
    return flows.funding_flows(read_dataset(spark, source, "perp_snapshots"))


def order_flow_imbalance(
    spark: SparkSession, source: SourceLike, width: timedelta = HOUR
) -> DataFrame:
    """Compute the taker buy/sell imbalance per market and time bucket (hourly by default)."""
    return flows.order_flow_imbalance(read_dataset(spark, source, "fills"), width)


def position_flows(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Split each perp market's daily volume into position-opening and position-closing volume."""
    return flows.position_flows(read_dataset(spark, source, "perp_fills"))


def trader_drawdown(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute each perp trader's net PnL, maximum drawdown and longest losing streak."""
    return performance.trader_drawdown(read_dataset(spark, source, "perp_fills"))


def position_round_trips(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Summarize the duration, size and PnL of each perp position's round trip (flat to flat)."""
    return performance.position_round_trips(read_dataset(spark, source, "perp_fills"))


def fifo_realized_pnl(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Recompute realized perp PnL and holding time with FIFO matching, alongside the reported PnL."""
    return performance.fifo_realized_pnl(read_dataset(spark, source, "perp_fills"))


def position_history(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Build an SCD Type 2 history of position opens, changes and closes from the daily snapshots."""
    return holdings.position_history(read_dataset(spark, source, "perp_snapshots"))


def trader_profile(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Combine each wallet's trading history with its current positions, margin and spot holdings."""
    latest_snapshots = run_in_parallel(
        spark, lambda name: read_latest_snapshot(spark, source, name), SNAPSHOT_DATASETS
    )
    return holdings.trader_profile(
        read_dataset(spark, source, "fills"), *latest_snapshots
    )


def mark_to_market_pnl(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute each perp trader's PnL between daily closes, including open positions and excluding funding."""
    return valuation.mark_to_market_pnl(
        *read_datasets(spark, source, "perp_fills", "perp_snapshots").values()
    )


def spot_portfolio_value(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute the USD value and cost basis of each wallet's spot holdings at every snapshot."""
    return valuation.spot_portfolio_value(
        *read_datasets(spark, source, "spot_snapshots", "candles").values()
    )


def market_concentration(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Measure how concentrated each perp market's volume is among its top traders."""
    return structure.market_concentration(read_dataset(spark, source, "perp_fills"))


def market_trader_overlap(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Measure trader overlap between pairs of markets."""
    return structure.market_trader_overlap(read_dataset(spark, source, "fills"))


def market_daily_report(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Report trading activity, closing price, open interest and spread per perp market and day."""
    datasets = read_datasets(
        spark, source, "perp_fills", "candles", "perp_snapshots", "order_books"
    )
    return structure.market_daily_report(
        *datasets.values(), Source.of(source).native_dex
    )


def cross_dex_basis(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute the basis between perps with the same symbol on different venues."""
    return structure.cross_dex_basis(read_dataset(spark, source, "candles"))


def return_correlation(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute the volatility and correlation of daily returns for each market pair."""
    return structure.return_correlation(read_dataset(spark, source, "candles"))


def taker_slippage(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute taker slippage against the prevailing mid price, per market and day."""
    fills, books = read_datasets(spark, source, "fills", "order_books").values()
    return execution.taker_slippage(fills, books, Source.of(source).native_dex)


def maker_markouts(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute each maker's markouts: gains or losses from price moves in the seconds after their fills."""
    return execution.maker_markouts(
        *read_datasets(spark, source, "fills", "candles").values()
    )


def twap_execution(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compare each TWAP order with the market VWAP over its execution window."""
    return execution.twap_execution(
        *read_datasets(spark, source, "fills", "candles").values()
    )


def liquidation_cascades(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Group each market's liquidations into cascades and report their size and price move."""
    return liquidations.liquidation_cascades(read_dataset(spark, source, "fills"))


def liquidation_ladder(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute the open interest that adverse price moves would liquidate, per market and snapshot."""
    return liquidations.liquidation_ladder(
        read_dataset(spark, source, "perp_snapshots")
    )


def approx_unique_traders(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Materialize a sketch per day and perp market at ``target``, then merge them to estimate unique traders."""
    daily_sketches = sketches.daily_trader_sketches(
        read_dataset(spark, source, "perp_fills")
    )
    return sketches.unique_traders(materialize(daily_sketches, target))


def approx_trade_size_quantiles(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Estimate trade size quantiles per market, since the mean can be misleading."""
    return sketches.trade_size_quantiles(read_dataset(spark, source, "fills"))


def approx_volume_percentile(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Estimate each perp trader's volume percentile to within one point, without a global sort."""
    return sketches.volume_percentiles(read_dataset(spark, source, "perp_fills"))


def counterparty_rank(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Score each wallet's centrality as a liquidity provider using PageRank."""
    return network.counterparty_rank(read_dataset(spark, source, "fills"))


def wash_trading_rings(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Detect groups of wallets that inflate perp volume by trading among themselves."""
    return network.wash_trading_rings(read_dataset(spark, source, "perp_fills"))
