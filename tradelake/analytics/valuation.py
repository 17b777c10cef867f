"""Valuation of perp positions and spot holdings at each snapshot."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    inline,
    lag,
    lead,
    lit,
    signum,
    struct,
    try_divide,
    unix_millis,
    when,
    zeroifnull,
)

from tradelake.functions.money import DOLLAR_TOKENS, TOTAL, exact_sum, sum_where
from tradelake.functions.names import snapshot_millis, snapshot_sort_key
from tradelake.operators.periods import join_to_periods
from tradelake.operators.rows import lookup_join, union_by_name, deduplicate_fills
from tradelake.session import durable_with_totals

_MIN_TIME_SENTINEL = -(1 << 62)
_MARK_SCHEMA = "struct<period_end: date, at_start: double, at_end: double>"


def mark_to_market_pnl(fills: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute each trader's realized PnL net of fees, plus the change in unrealized PnL, between consecutive closes.

    The daily close is the day's latest snapshot with a timestamp in its file name. Days without a close are
    included in the period that ends at the next close.
    """
    snapshot_files = (
        snapshots.select("date", "file_name")
        .distinct()
        .filter(snapshot_millis().isNotNull())
    )
    latest_files = (
        snapshot_files.groupBy("date")
        .agg(F.max(snapshot_sort_key()).alias("close"))
        .select("date", "close.*")
    )
    closes, date_range = durable_with_totals(latest_files, F.min("date"), F.max("date"))
    # With one close per day, the data is small enough for a single-partition window and a broadcast join.
    date_window = Window.orderBy("date")
    closes = closes.select(
        "date",
        "file_name",
        lag("snapshot_ms").over(date_window).alias("start_ms"),
        col("snapshot_ms").alias("end_ms"),
        lead("date").over(date_window).alias("next_close"),
    )
    periods = closes.select(
        col("date").alias("period_end"), "start_ms", "end_ms"
    ).dropna()
    period_fills = join_to_periods(
        deduplicate_fills(fills, "timestamp", "realized_pnl", "fee"),
        periods,
        list(filter(None, date_range)),
    )
    unrealized_pnl = F.abs("notional") * signum("size") - col("size") * col(
        "entry_price"
    )
    closing_mark = struct(
        when(col("start_ms").isNotNull(), col("date")), lit(0.0), unrealized_pnl
    )
    opening_mark = struct("next_close", unrealized_pnl, lit(0.0))
    marks = array(*(mark.cast(_MARK_SCHEMA) for mark in (closing_mark, opening_mark)))
    position_marks = snapshots.join(broadcast(closes), ["date", "file_name"]).select(
        "user", inline(marks)
    )
    totals = (
        union_by_name(
            [
                period_fills.withColumnRenamed("address", "user"),
                position_marks.dropna(subset="period_end"),
            ]
        )
        .groupBy("period_end", col("user").alias("trader"))
        .agg(
            zeroifnull(exact_sum("realized_pnl")).cast(TOTAL).alias("realized_pnl"),
            zeroifnull(exact_sum("fee")).cast(TOTAL).alias("fees"),
            zeroifnull(F.sum("at_start")).alias("unrealized_start"),
            zeroifnull(F.sum("at_end")).alias("unrealized_end"),
        )
    )
    net_realized_pnl = col("realized_pnl").cast("double") - col("fees").cast("double")
    return totals.withColumn(
        "net_pnl", net_realized_pnl + col("unrealized_end") - col("unrealized_start")
    )


def spot_portfolio_value(balances: DataFrame, candles: DataFrame) -> DataFrame:
    """Value each wallet's holdings at the last USD price before each snapshot. Unpriced holdings are only counted."""
    is_cash = col("token").isin(*DOLLAR_TOKENS)
    holdings = lookup_join(
        balances,
        _get_spot_prices_asof(balances.filter(~is_cash), candles),
        ["file_name", "token"],
        "left",
    )
    price = when(is_cash, 1.0).otherwise(col("price"))
    portfolio_values = holdings.groupBy("date", "file_name", "user").agg(
        count("*").alias("tokens"),
        count_if(price.isNull()).alias("unpriced_tokens"),
        sum_where(price.isNotNull(), col("balance") * price).alias("value_usd"),
        sum_where(is_cash, col("balance")).alias("cash_usd"),
        sum_where(price.isNotNull(), col("entry_value")).alias("cost_usd"),
    )
    return portfolio_values.withColumn(
        "value_to_cost", try_divide("value_usd", "cost_usd")
    )


def _get_spot_prices_asof(balances: DataFrame, candles: DataFrame) -> DataFrame:
    """Return the as-of ``price`` for each snapshot ``file_name`` and ``token`` in ``balances``.

    Candles are first reduced to the latest one per token between consecutive snapshots, so the forward-fill
    window scales with the number of snapshots regardless of how actively the token trades.
    """
    held_tokens = (
        balances.groupBy("file_name", "token")
        .agg(F.min("date").alias("date"))
        .withColumn("at", snapshot_millis())
    )
    lookup_keys, date_range = durable_with_totals(
        held_tokens.dropna(subset="at"), F.min("date"), F.max("date")
    )
    end_ms = col("at") - 1
    start_ms = lag(end_ms, default=_MIN_TIME_SENTINEL).over(Window.orderBy("at"))
    periods = (
        lookup_keys.select("at")
        .distinct()
        .select("at", start_ms.alias("start_ms"), end_ms.alias("end_ms"))
    )
    has_usd_price = (
        (col("asset_class") == "spot")
        & col("quote_symbol").isin(*DOLLAR_TOKENS)
        & (col("close") > 0)
    )
    recency_key = struct((-unix_millis("timestamp")).alias("age"), "coin", "close")
    quotes = (
        join_to_periods(
            candles.filter(has_usd_price), periods, list(filter(None, date_range))
        )
        .groupBy(col("base_symbol").alias("token"), "at")
        .agg(F.min(recency_key).alias("quote"))
    )
    price = (
        F.min("quote")
        .over(Window.partitionBy("token").orderBy("at"))["close"]
        .cast("double")
    )
    return (
        union_by_name([lookup_keys, quotes])
        .select("file_name", "token", price.alias("price"))
        .dropna()
    )
