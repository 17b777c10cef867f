"""Trader performance metrics: drawdowns, round trips and FIFO realized PnL."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    try_divide,
    unix_millis,
    when,
    zeroifnull,
)

from tradelake.functions.fills import end_position, apply_side_sign
from tradelake.functions.money import AMOUNT, TOTAL, exact_product, exact_sum
from tradelake.functions.utc import utc_day
from tradelake.operators.rows import deduplicate_fills
from tradelake.operators.timeline import (
    preceding_agg,
    with_running_aggregates,
    overall_agg,
    cumulative_agg,
)

POSITION_KEY = ("trader", "coin")
FILL_ORDER = ("timestamp", "trade_id")

# Precision is high enough for any running total, but low enough that Spark preserves scale 10 on subtraction.
_RUNNING_TOTAL_TYPE = "decimal(36,10)"


def trader_drawdown(fills: DataFrame) -> DataFrame:
    """Compute each trader's PnL net of fees, maximum drawdown and longest streak of losing days."""
    fill_pnl = deduplicate_fills(
        fills, utc_day().alias("day"), (col("realized_pnl") - col("fee")).alias("net")
    )
    daily_pnl = fill_pnl.groupBy(col("address").alias("trader"), "day").agg(
        F.sum("net").alias("net")
    )
    trader_window = Window.partitionBy("trader").orderBy("day")
    peak = greatest(F.max("equity").over(trader_window), lit(0))
    last_day_without_loss = F.max(
        when(col("net") >= 0, col("day_number")).otherwise(0)
    ).over(trader_window)
    trough_date = min_by("day", struct(-col("drawdown"), "day"))
    return (
        daily_pnl.withColumns(
            {
                "equity": F.sum("net").over(trader_window).cast(_RUNNING_TOTAL_TYPE),
                "day_number": row_number().over(trader_window),
            }
        )
        .withColumns(
            {
                "drawdown": peak - col("equity"),
                "streak": col("day_number") - last_day_without_loss,
            }
        )
        .groupBy("trader")
        .agg(
            count("*").alias("active_days"),
            exact_sum("net").alias("net_pnl"),
            F.max("drawdown").cast(TOTAL).alias("max_drawdown"),
            when(F.max("drawdown") > 0, trough_date).alias("trough_date"),
            F.max("streak").cast("long").alias("losing_streak"),
        )
    )


def position_round_trips(fills: DataFrame) -> DataFrame:
    """Group fills into flat-to-flat round trips. A trader's first fill in a market always starts a round trip."""
    deduped_fills = deduplicate_fills(
        fills,
        "coin",
        "timestamp",
        "start_position",
        "realized_pnl",
        "fee",
        "is_liquidation",
        end_position().alias("end_position"),
    ).withColumnRenamed("address", "trader")
    starts_flat = (col("start_position") == 0).cast("long")
    running_counts = with_running_aggregates(
        deduped_fills,
        POSITION_KEY,
        FILL_ORDER,
        flat_starts=cumulative_agg(F.sum, starts_flat),
        first=overall_agg(F.min, struct(*FILL_ORDER, starts_flat.alias("from_flat"))),
    )
    trip_number = col("flat_starts") + 1 - col("first.from_flat")
    return running_counts.groupBy(*POSITION_KEY, trip_number.alias("trip_number")).agg(
        F.min("timestamp").alias("opened_at"),
        F.max("timestamp").alias("last_fill_at"),
        count("*").alias("fill_count"),
        F.max(greatest(F.abs("start_position"), F.abs("end_position")))
        .cast(TOTAL)
        .alias("max_position"),
        exact_sum("realized_pnl").alias("realized_pnl"),
        exact_sum("fee").alias("fees"),
        max_by(col("end_position") == 0, struct(*FILL_ORDER)).alias("closed"),
        (count_if("is_liquidation") > 0).alias("liquidated"),
    )


def fifo_realized_pnl(fills: DataFrame) -> DataFrame:
    """Compute realized PnL and holding time per trader and market using FIFO matching.

    The n-th unit bought matches the n-th unit sold, so no lot queue is needed. Running totals determine
    how much of each fill is eventually matched and how much of it closes an earlier fill. PnL is matched sell
    value minus matched buy value, and holding time is size-weighted closing times minus opening times.
    """
    valid_fills = fills.filter((col("size") > 0) & col("side").isin("buy", "sell"))
    deduped_fills = deduplicate_fills(
        valid_fills, "coin", "timestamp", "side", "price", "size", "realized_pnl"
    )
    buy_size, sell_size = (
        when(col("side") == side, col("size")).otherwise(0) for side in ("buy", "sell")
    )
    running_totals = with_running_aggregates(
        deduped_fills.withColumnRenamed("address", "trader"),
        POSITION_KEY,
        FILL_ORDER,
        bought_before=preceding_agg(F.sum, buy_size),
        sold_before=preceding_agg(F.sum, sell_size),
        bought=overall_agg(F.sum, buy_size),
        sold=overall_agg(F.sum, sell_size),
    )
    prior_same_side_size = _select_by_side(buy="bought_before", sell="sold_before")
    matched_size = _clamp_to_fill_size(
        _select_by_side(buy="sold", sell="bought") - prior_same_side_size
    )
    closing_size = _clamp_to_fill_size(
        _select_by_side(buy="sold_before", sell="bought_before") - prior_same_side_size
    )
    opening_size = col("paired") - col("closing")
    weighted_millis = (col("closing") - opening_size).cast(AMOUNT) * unix_millis(
        "timestamp"
    ).cast("decimal(15,0)")
    return (
        running_totals.withColumns({"paired": matched_size, "closing": closing_size})
        .groupBy(*POSITION_KEY)
        .agg(
            exact_sum("closing").alias("matched_size"),
            exact_sum(apply_side_sign(col("size"))).alias("open_size"),
            exact_sum(
                exact_product(col("price"), apply_side_sign(-col("paired")))
            ).alias("fifo_pnl"),
            try_divide(
                F.sum(weighted_millis).cast("double") / 1000, F.sum("closing")
            ).alias("avg_hold_seconds"),
            exact_sum("realized_pnl").alias("reported_pnl"),
        )
    )


def _select_by_side(buy: str, sell: str) -> Column:
    return zeroifnull(when(col("side") == "buy", col(buy)).otherwise(col(sell))).cast(
        _RUNNING_TOTAL_TYPE
    )


def _clamp_to_fill_size(quantity: Column) -> Column:
    return least(greatest(quantity, lit(0)), col("size")).cast(AMOUNT)
