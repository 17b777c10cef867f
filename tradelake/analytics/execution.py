"""Execution quality metrics for takers, makers and TWAP orders."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    countDistinct,
    timestamp_millis,
    try_divide,
    unix_millis,
    when,
)

from tradelake.functions.fills import exact_fill_value, fill_value, apply_side_sign
from tradelake.functions.money import AMOUNT, exact_product, exact_sum
from tradelake.functions.names import NATIVE_DEX, book_market
from tradelake.functions.quotes import best_price, best_quote
from tradelake.functions.utc import SECOND, bucket_start, utc_day
from tradelake.operators.rows import (
    FILL_KEY,
    explode_literals,
    deduplicate_books,
    deduplicate_candles,
    deduplicate_fills,
)
from tradelake.operators.timeline import asof_join, range_sums

MAX_QUOTE_AGE = 120 * SECOND
MARKOUT_SECONDS = (5, 60, 300)


def taker_slippage(
    fills: DataFrame, books: DataFrame, native_dex: str = NATIVE_DEX
) -> DataFrame:
    """Compute taker slippage against the latest order book mid price, per market and day.

    A fill is unquoted if that book is stale or lacks a positive bid or ask; there is no fallback to an older book.
    """
    taker_fills = deduplicate_fills(
        fills.filter("crossed"), "coin", "timestamp", "side", "price", "size"
    ).drop(*FILL_KEY)
    # Use twice the mid price to stay within a decimal scale of 10, so costs sum exactly.
    bid_plus_ask = best_quote("bids").try_cast(AMOUNT) + best_quote("asks").try_cast(
        AMOUNT
    )
    is_two_sided = (best_price("bids") > 0) & (best_price("asks") > 0)
    quotes = deduplicate_books(
        books, when(is_two_sided, bid_plus_ask).alias("twice_mid")
    ).select(
        book_market(native_dex).alias("coin"),
        timestamp_millis("block_time_ms").alias("timestamp"),
        "twice_mid",
    )
    price = col("price")
    size = col("size")
    twice_mid = col("latest.twice_mid")
    slippage = (
        F.sum(exact_product(price + price - twice_mid, apply_side_sign(size))).cast(
            "double"
        )
        / 2
    )
    return (
        asof_join(taker_fills, quotes, ["coin"], "timestamp", MAX_QUOTE_AGE)
        .groupBy("coin", utc_day().alias("trade_date"))
        .agg(
            count("*").alias("taker_fills"),
            count(twice_mid).alias("quoted_fills"),
            slippage.alias("slippage_usd"),
            _basis_points(slippage, F.sum(size * twice_mid.cast("double")) / 2).alias(
                "slippage_bps"
            ),
        )
    )


def maker_markouts(
    fills: DataFrame, candles: DataFrame, horizons: Sequence[int] = MARKOUT_SECONDS
) -> DataFrame:
    """Compute markouts per maker, using the last close within each horizon (in seconds) after a fill."""
    horizon_end = timestamp_millis(
        unix_millis("timestamp") + col("horizon_seconds") * 1000
    )
    fill_horizons = (
        deduplicate_fills(
            fills.filter(~col("crossed")), "coin", "timestamp", "side", "price", "size"
        )
        .withColumn("horizon_seconds", explode_literals(horizons))
        .withColumn("horizon_end", horizon_end)
    )
    markout_price = when(
        col("latest.timestamp") > col("timestamp"), col("latest.close")
    )
    markout = F.sum(
        exact_product(markout_price - col("price"), apply_side_sign(col("size")))
    ).cast("double")
    return (
        asof_join(
            fill_horizons,
            deduplicate_candles(candles, "close"),
            ["coin"],
            "horizon_end",
            max(horizons) * SECOND,
        )
        .groupBy(col("address").alias("maker"), "horizon_seconds")
        .agg(
            count("*").alias("maker_fills"),
            count(markout_price).alias("priced_fills"),
            markout.alias("markout_usd"),
            _basis_points(
                markout, F.sum(when(markout_price.isNotNull(), fill_value()))
            ).alias("markout_bps"),
        )
    )


def twap_execution(fills: DataFrame, candles: DataFrame) -> DataFrame:
    """Compute each TWAP order's average price, market VWAP and participation rate over its execution window."""
    twap_fills = fills.filter(col("twap_id").isNotNull())
    orders = (
        deduplicate_fills(
            twap_fills,
            "twap_id",
            "coin",
            "side",
            "order_id",
            "timestamp",
            "price",
            "size",
        )
        .groupBy("twap_id", col("address").alias("trader"), "coin", "side")
        .agg(
            countDistinct("order_id").alias("slices"),
            F.min("timestamp").alias("started_at"),
            F.max("timestamp").alias("ended_at"),
            exact_sum("size").alias("total_size"),
            _safe_divide(F.sum(exact_fill_value()), F.sum("size")).alias("avg_price"),
        )
    )
    order_ranges = orders.withColumn("first_second", bucket_start("started_at", SECOND))
    market_volumes = deduplicate_candles(candles, "volume", "volume_quote")
    return range_sums(
        order_ranges, market_volumes, ["coin"], "first_second", "ended_at"
    ).select(
        *orders.columns,
        _safe_divide(col("volume_quote"), col("volume")).alias("market_vwap"),
        _safe_divide(col("total_size"), col("volume")).alias("participation"),
    )


def _safe_divide(dividend: Column, divisor: Column) -> Column:
    return try_divide(dividend.cast("double"), divisor.cast("double"))


def _basis_points(amount: Column, base: Column) -> Column:
    return _safe_divide(10_000 * amount, base)
