"""Integrity audits that each run on a single raw dataset."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    count_if,
    floor,
    greatest,
    lit,
    reverse,
    size,
    struct,
    timestamp_millis,
    when,
    zip_with,
)

from tradelake.functions.fills import end_position
from tradelake.functions.money import TOTAL
from tradelake.functions.names import book_coin
from tradelake.functions.quotes import best_price, numbers
from tradelake.functions.utc import HOUR, MILLISECOND, MINUTE
from tradelake.operators.rows import deduplicate_books, deduplicate_fills
from tradelake.operators.timeline import preceding_agg, with_running_aggregates


def trade_pairing(fills: DataFrame) -> DataFrame:
    """Return trades whose fills do not form a valid pair.

    A valid pair has one buyer and one seller, one taker and one maker, and matching coin, price, size and timestamp.
    """
    terms = struct("coin", "price", "size", "timestamp")
    trades = (
        deduplicate_fills(
            fills, "coin", "price", "size", "timestamp", "side", "crossed"
        )
        .groupBy("trade_id")
        .agg(
            count("*").alias("fill_count"),
            count_if("crossed").alias("takers"),
            count_if(col("side") == "buy").alias("buys"),
            count_if(col("side") == "sell").alias("sells"),
            F.min("timestamp").alias("first_at"),
            (F.min(terms) != F.max(terms)).alias("terms_differ"),
        )
    )
    failure_reason = (
        when(col("fill_count") == 1, "missing_side")
        .when(col("fill_count") > 2, "extra_side")
        .when((col("buys") != 1) | (col("sells") != 1), "sides")
        .when(col("takers") != 1, "roles")
        .when(col("terms_differ"), "terms")
    )
    return trades.select(
        "trade_id", failure_reason.alias("fault"), "fill_count", "takers", "first_at"
    ).dropna(subset="fault")


def position_continuity(fills: DataFrame) -> DataFrame:
    """Return fills whose start position differs from the previous fill's end position, per trader and coin.

    A mismatch indicates a missing fill.
    """
    deduplicated_fills = deduplicate_fills(
        fills,
        "coin",
        "timestamp",
        "start_position",
        end_position().alias("end_position"),
    )
    previous_fill = preceding_agg(
        F.max, struct("timestamp", "trade_id", "end_position")
    )
    expected_position = col("previous.end_position")
    # Unlike max, a count needs deduplicated input, so including one lets the aggregates share a scan and a shuffle.
    preceding_count = preceding_agg(F.sum, lit(1))
    return (
        with_running_aggregates(
            deduplicated_fills,
            ["address", "coin"],
            ["timestamp", "trade_id"],
            previous=previous_fill,
            earlier=preceding_count,
        )
        .filter((col("earlier") > 0) & (col("start_position") != expected_position))
        .select(
            "trade_id",
            col("address").alias("trader"),
            "coin",
            "timestamp",
            col("previous.trade_id").alias("previous_trade_id"),
            "start_position",
            expected_position.cast(TOTAL).alias("expected_position"),
            (col("start_position") - expected_position).cast(TOTAL).alias("gap"),
        )
    )


def book_integrity(books: DataFrame) -> DataFrame:
    """Report malformed order books and gaps in the one-minute snapshot cadence, per market and date partition."""
    flagged_books = deduplicate_books(
        books,
        "date",
        ((size("bids.px") == 0) | (size("asks.px") == 0)).alias("empty_side"),
        (best_price("bids") >= best_price("asks")).alias("crossed"),
        (
            _not_strictly_increasing(reverse(numbers("bids.px")))
            | _not_strictly_increasing(numbers("asks.px"))
        ).alias("unsorted"),
    ).withColumns(
        {"coin": book_coin(), "captured_at": timestamp_millis("block_time_ms")}
    )
    group_keys = ["dex", "coin", "date"]
    books_with_lag = with_running_aggregates(
        flagged_books,
        group_keys,
        ["captured_at"],
        HOUR,
        previous_ms=preceding_agg(F.max, col("block_time_ms")),
    )
    minute, previous_minute = (
        floor(col(column) / (MINUTE // MILLISECOND))
        for column in ("block_time_ms", "previous_ms")
    )
    return books_with_lag.groupBy(*group_keys).agg(
        count("*").alias("snapshots"),
        *(count_if(flag).alias(flag) for flag in ("empty_side", "crossed", "unsorted")),
        F.sum(greatest(minute - previous_minute - 1, lit(0))).alias("missing_minutes"),
        F.max(col("block_time_ms") - col("previous_ms")).alias("longest_gap_ms"),
    )


def _not_strictly_increasing(prices: Column) -> Column:
    """Return whether any price is less than or equal to the previous one."""
    next_prices = F.slice(prices, 2, size(prices))
    return array_contains(
        zip_with(prices, next_prices, lambda price, next_price: next_price <= price),
        True,
    )
