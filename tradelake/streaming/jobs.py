"""Structured Streaming jobs.

Each job takes a stream of raw fills and a dedicated root folder, processes all available files, and
returns its table. The result is independent of batch boundaries, arrival order, duplicates and restarts.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tradelake.functions.money import cast_decimals_to_double
from tradelake.models.staging import STAGED_FILL_KEY, conform_fills
from tradelake.operators.merge import merge_into
from tradelake.operators.rows import FILL_KEY, deduplicate_by_key
from tradelake.sources.table import Table
from tradelake.streaming import folds, trades
from tradelake.streaming.runner import (
    process_available_batches,
    fold_fills_exactly_once,
)


def stream_fills(fills: DataFrame, root: str) -> DataFrame:
    """Stage and upsert incoming perp fills, including late-arriving fills that the daily load misses."""
    staging_table = Table(fills.sparkSession, f"{root}/table", "trade_date")

    def upsert_batch(batch_df: DataFrame) -> None:
        merge_into(
            staging_table,
            deduplicate_by_key(batch_df, STAGED_FILL_KEY),
            STAGED_FILL_KEY,
        )

    process_available_batches(
        conform_fills(_filter_perp_fills(fills)), root, staging_table, upsert_batch
    )
    return cast_decimals_to_double(staging_table.read())


def stream_trader_daily(fills: DataFrame, root: str) -> DataFrame:
    """Incrementally aggregate perp activity by day, trader and symbol, updating past days for late-arriving fills."""
    required_cols = (
        "timestamp",
        "base_symbol",
        "side",
        "price",
        "size",
        "realized_pnl",
        "fee",
        "is_liquidation",
        "crossed",
    )
    table = fold_fills_exactly_once(
        _filter_perp_fills(fills).select(*FILL_KEY, *required_cols),
        root,
        "trade_date",
        folds.daily_activity,
    )
    return cast_decimals_to_double(table.read())


def stream_candles(fills: DataFrame, root: str) -> DataFrame:
    """Build one-minute candles from taker fills without waiting for the published candles."""
    taker_fills = fills.filter("crossed").select(
        *FILL_KEY, "timestamp", "coin", "price", "size"
    )
    table = fold_fills_exactly_once(
        taker_fills, root, "trade_date", folds.minute_candles
    )
    return table.read().select(
        "coin",
        "timestamp",
        col("first.price").alias("open"),
        "high",
        "low",
        col("last.price").alias("close"),
        "volume",
        col("volume_quote").cast("double"),
        "trade_count",
    )


def stream_trade_matching(fills: DataFrame, root: str) -> DataFrame:
    """Maintain one row per trade with its taker and maker, updating it when the second side arrives."""
    table = Table(fills.sparkSession, f"{root}/table", "trade_date")
    process_available_batches(
        fills.select(*trades.SIDE_COLUMNS),
        root,
        table,
        partial(trades.absorb_sides, table),
    )
    return table.read().drop("trade_date")


def stream_live_positions(fills: DataFrame, root: str) -> DataFrame:
    """Maintain each trader's current perp position per market between daily snapshots.

    Each batch appends only the positions it changed to the change feed table at ``<root>/changes``.
    """
    change_feed = Table(fills.sparkSession, f"{root}/changes")

    def publish_changes(state_table: Table) -> None:
        published_version = change_feed.version().notes.get("state_version", 0)
        changed_df = state_table.read(since=published_version).filter(
            col("changed_in") > published_version
        )
        change_feed.replace_partitions(
            _select_positions(changed_df),
            [],
            {"state_version": state_table.version().number},
        )

    required_cols = (
        "timestamp",
        "coin",
        "side",
        "price",
        "size",
        "start_position",
        "realized_pnl",
    )
    perp_fills = _filter_perp_fills(fills).select(*FILL_KEY, *required_cols)
    return _select_positions(
        fold_fills_exactly_once(
            perp_fills, root, "bucket", folds.live_positions, publish_changes
        ).read()
    )


def stream_trader_sessions(fills: DataFrame, root: str) -> DataFrame:
    """Sessionize each trader's fills, splitting on gaps over 30 minutes. A late fill may merge two sessions."""
    projected_fills = fills.select(*FILL_KEY, "timestamp", "price", "size", "crossed")
    table = fold_fills_exactly_once(
        projected_fills, root, "end_date", folds.trader_sessions
    )
    return cast_decimals_to_double(table.read().drop("end_date"))


def stream_liquidation_alerts(fills: DataFrame, root: str) -> DataFrame:
    """Count liquidations per market in sliding five-minute windows, flagging windows with multiple traders."""
    liquidations = fills.filter("is_liquidation").select(
        *FILL_KEY, "timestamp", "coin", "price", "size"
    )
    table = fold_fills_exactly_once(
        liquidations, root, "start_date", folds.liquidation_windows
    )
    return table.read().drop("start_date")


def _filter_perp_fills(fills: DataFrame) -> DataFrame:
    return fills.filter(col("asset_class") == "perp")


def _select_positions(state_df: DataFrame) -> DataFrame:
    return state_df.select(
        "trader",
        "coin",
        "last.position",
        col("last.price").alias("last_price"),
        col("last.timestamp").alias("last_fill_at"),
        "fill_count",
        "realized_pnl",
    )
