"""Fee revenue, funding payments, order flow imbalance and position flows."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    datediff,
    greatest,
    lag,
    least,
    lit,
    signum,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tradelake.functions.fills import fill_value, apply_side_sign
from tradelake.functions.money import (
    DOLLAR_TOKENS,
    cast_decimals_to_double,
    exact_product,
    sum_where,
)
from tradelake.functions.utc import HOUR, bucket_start, utc_day
from tradelake.models.staging import stage_positions
from tradelake.operators.rows import FILL_KEY, deduplicate_by_key, deduplicate_fills


def fee_revenue(fills: DataFrame) -> DataFrame:
    """Aggregate fees and rebates in USD per day, venue and asset class.

    Fees in dollar tokens are taken at face value. Spot buyers pay in the base asset, which is converted at
    the fill price if it is quoted in dollars. All other fees are excluded and counted in ``unvalued_fees``.
    ``net_fee_bps`` is net fee revenue relative to the combined volume of both sides.
    """
    is_convertible = (col("fee_token") == col("base_symbol")) & col(
        "quote_symbol"
    ).isin(*DOLLAR_TOKENS)
    usd_rate = when(col("fee_token").isin(*DOLLAR_TOKENS) | (col("fee") == 0), 1).when(
        is_convertible, col("price")
    )
    fee = col("fee_usd")
    totals = (
        deduplicate_by_key(fills, FILL_KEY)
        .withColumn("fee_usd", exact_product(col("fee"), usd_rate))
        .groupBy(utc_day().alias("trade_date"), "dex", "asset_class")
        .agg(
            F.sum(fill_value()).alias("volume_usd"),
            sum_where(fee > 0, fee).alias("fees_usd"),
            sum_where(fee < 0, -fee).alias("rebates_usd"),
            zeroifnull(F.sum(fee)).alias("net_fees_usd"),
            count_if(fee.isNull()).alias("unvalued_fees"),
        )
    )
    return cast_decimals_to_double(totals).withColumn(
        "net_fee_bps", try_divide(10_000 * col("net_fees_usd"), "volume_usd")
    )


def funding_flows(snapshots: DataFrame) -> DataFrame:
    """Compute funding earned per market and side since the previous snapshot date, ``days_spanned`` days earlier.

    Snapshots store cumulative funding, which resets to zero when a position is reopened. The delta is therefore
    computed only for positions that were on the same side in the previous snapshot and show no sign of reopening:
    funding reset to zero, or an entry price change without a size increase. All other positions, including
    new ones, are counted in ``unmeasured_positions``. ``funding_bps`` is the daily rate on the notional
    of the measured positions.
    """
    # One row per day, so this is small enough for a single-partition window and a broadcast join.
    calendar = snapshots.select(col("date").alias("snapshot_date")).distinct()
    calendar = calendar.withColumn(
        "previous_date", lag("snapshot_date").over(Window.orderBy("snapshot_date"))
    )
    state = struct("snapshot_date", "size", "entry_price", "funding_pnl")
    prev = col("before")
    is_carried_over = (prev.snapshot_date == col("previous_date")) & (
        signum("size") == signum(prev["size"])
    )
    is_reset = (col("funding_pnl") == 0) & (prev.funding_pnl != 0)
    is_reopened = (col("entry_price") != prev.entry_price) & (
        F.abs("size") <= F.abs(prev["size"])
    )
    is_measured = col("earned").isNotNull()
    return (
        stage_positions(snapshots)
        .withColumn(
            "before",
            lag(state).over(
                Window.partitionBy("trader", "market").orderBy("snapshot_date")
            ),
        )
        .filter(col("size") != 0)
        .join(broadcast(calendar), "snapshot_date")
        .withColumn(
            "earned",
            when(
                is_carried_over & ~is_reset & ~is_reopened,
                col("funding_pnl") - prev.funding_pnl,
            ),
        )
        .groupBy(
            "snapshot_date",
            "market",
            when(col("size") > 0, "long").otherwise("short").alias("side"),
            datediff("snapshot_date", "previous_date")
            .cast("long")
            .alias("days_spanned"),
        )
        .agg(
            count_if(is_measured).alias("positions"),
            count_if(~is_measured).alias("unmeasured_positions"),
            sum_where(is_measured, F.abs("notional")).alias("notional_usd"),
            F.sum("earned").alias("funding_usd"),
        )
        .withColumn(
            "funding_bps",
            try_divide(
                10_000 * col("funding_usd") / col("days_spanned"), "notional_usd"
            ),
        )
    )


def order_flow_imbalance(fills: DataFrame, width: timedelta = HOUR) -> DataFrame:
    """Aggregate taker buy and sell volume per market and time bucket; ``imbalance`` ranges from -1 to 1."""
    taker_fills = deduplicate_fills(
        fills.filter("crossed"),
        "coin",
        "timestamp",
        "side",
        fill_value().alias("value"),
    )
    buy_volume, sell_volume = (
        sum_where(col("side") == side, col("value")) for side in ("buy", "sell")
    )
    return taker_fills.groupBy(
        "coin", bucket_start("timestamp", width).alias("timestamp")
    ).agg(
        count("*").alias("trades"),
        buy_volume.alias("bought_usd"),
        sell_volume.alias("sold_usd"),
        try_divide(buy_volume - sell_volume, buy_volume + sell_volume).alias(
            "imbalance"
        ),
    )


def position_flows(fills: DataFrame) -> DataFrame:
    """Compute open interest flows: the USD notional of longs and shorts opened and closed per day and market.

    Fills are classified by ``start_position`` rather than the direction label, so a fill that flips a position
    is split into a closing part and an opening part on the opposite side.
    """
    opposing_size = greatest(-apply_side_sign(col("start_position")), lit(0))
    closing_size = least(col("size"), opposing_size)
    opening_size = col("size") - closing_size
    is_buy = col("side") == "buy"

    def sum_notional(condition: Column, size: Column) -> Column:
        return sum_where(condition, size.cast("double") * col("price").cast("double"))

    return (
        deduplicate_by_key(fills, FILL_KEY)
        .groupBy(utc_day().alias("trade_date"), "coin")
        .agg(
            sum_notional(is_buy, opening_size).alias("longs_opened_usd"),
            sum_notional(~is_buy, closing_size).alias("longs_closed_usd"),
            sum_notional(~is_buy, opening_size).alias("shorts_opened_usd"),
            sum_notional(is_buy, closing_size).alias("shorts_closed_usd"),
        )
    )
