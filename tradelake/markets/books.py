"""Quotes, depth and execution cost from order books. Price levels are processed as arrays within each row."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    desc,
    forall,
    inline,
    least,
    lit,
    posexplode_outer,
    sequence,
    struct,
    when,
    zip_with,
)

from tradelake.functions.money import AMOUNT, PRODUCT, exact_product
from tradelake.functions.names import book_coin
from tradelake.functions.quotes import (
    best_price,
    best_quote,
    mid_price,
    numbers,
    spread,
)
from tradelake.operators.rows import deduplicate_books

SIDES = ("bids", "asks")


def top_of_book(books: DataFrame) -> DataFrame:
    """Return the best bid, best ask, spread and mid price of each order book."""
    return books.select(
        *_book_id_columns(),
        best_price("bids").alias("best_bid"),
        best_price("asks").alias("best_ask"),
        spread().alias("spread"),
        mid_price().alias("mid"),
    )


def best_quotes(books: DataFrame) -> DataFrame:
    """Return each market's best quotes in time order, kept as strings to preserve precision."""
    quotes = books.select(
        *_book_id_columns(),
        best_quote("bids").alias("best_bid"),
        best_quote("asks").alias("best_ask"),
    )
    return quotes.orderBy("dex", "coin", "block_time_ms")


def book_depth(books: DataFrame, bps: int) -> DataFrame:
    """Compute the resting USD notional within ``bps`` basis points of the mid price; null for an empty side."""
    min_price, max_price = (
        col("mid") * ((10_000 + offset) / 10_000) for offset in (-bps, bps)
    )

    def depth(side: str) -> Column:
        def notional_in_range(price: Column, size: Column) -> Column:
            return when(
                price >= min_price if side == "bids" else price <= max_price,
                size * price,
            )

        notionals = array_compact(
            zip_with(numbers(f"{side}.px"), numbers(f"{side}.sz"), notional_in_range)
        )
        return when(F.size(f"{side}.px") > 0, _array_sum(notionals))

    return books.withColumn("mid", mid_price()).select(
        *_book_id_columns(),
        "mid",
        depth("bids").alias(f"bid_{bps}bps_usd"),
        depth("asks").alias(f"ask_{bps}bps_usd"),
    )


def book_levels(books: DataFrame, sides: Sequence[str] = SIDES) -> DataFrame:
    """Explode books into one row per price level. An empty side yields a row of nulls, so no book is dropped."""
    by_side = F.array(
        *(struct(lit(side).alias("side"), col(side).alias("levels")) for side in sides)
    )
    return (
        books.select(*_book_id_columns(), inline(by_side))
        .select("*", posexplode_outer("levels").alias("index", "entry"))
        .withColumn("level", (col("index") + 1).cast("long"))
        .select("dex", "coin", "block_time_ms", "side", "level", "entry.*")
    )


def spread_by_coin(books: DataFrame) -> DataFrame:
    """Average the spread and mid price per venue, date partition and coin, over books with both a bid and an ask."""
    return (
        books.groupBy("dex", "date", book_coin().alias("coin"))
        .agg(avg(spread()).alias("avg_spread"), avg(mid_price()).alias("avg_mid"))
        .orderBy("dex", "date", desc("avg_mid"), "coin")
    )


def book_sweep_cost(books: DataFrame, order_sizes: Sequence[int]) -> DataFrame:
    """Compute how often a market order of each USD size would fill, and its mean slippage from the mid price.

    Books with an empty side or a non-positive price or size are excluded. Deduplication runs after
    the costs are computed, so the level arrays are never shuffled.
    """
    levels = {
        f"{side}_{field}": numbers(f"{side}.{field}")
        for side in SIDES
        for field in ("px", "sz")
    }
    # Projecting the arrays through a generator (inline) stops Spark from parsing them again for the filter.
    parsed = books.select(
        "*",
        inline(F.array(struct(*(array.alias(name) for name, array in levels.items())))),
    )
    valid_books = parsed.filter(reduce(and_, map(_all_positive, levels))).withColumns(
        {
            f"{side}_worth": _array_sum(
                zip_with(f"{side}_px", f"{side}_sz", lambda px, sz: px * sz)
            )
            for side in SIDES
        }
    )
    sweep_costs = [
        struct(
            lit(order_side).alias("side"),
            lit(order_usd).cast("long").alias("order_usd"),
            (
                sign
                * 10_000
                * (_average_fill_price(book_side, order_usd) / mid_price() - 1)
            ).alias("cost_bps"),
        )
        for order_side, book_side, sign in (("buy", "asks", 1), ("sell", "bids", -1))
        for order_usd in order_sizes
    ]
    return (
        deduplicate_books(valid_books, F.array(*sweep_costs).alias("outcomes"))
        .select("dex", book_coin().alias("coin"), inline("outcomes"))
        .groupBy("dex", "coin", "side", "order_usd")
        .agg(
            count("*").alias("books"),
            count("cost_bps").alias("fillable_books"),
            avg("cost_bps").alias("avg_cost_bps"),
        )
    )


def _book_id_columns() -> list[Column]:
    return [col("dex"), book_coin().alias("coin"), col("block_time_ms")]


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def _all_positive(values: str) -> Column:
    return (F.size(values) > 0) & forall(values, lambda value: value > 0)


def _average_fill_price(side: str, order_usd: int) -> Column:
    """Return the average price to fill ``order_usd`` against a side in stored order; null if depth is insufficient."""
    prices, sizes, notional = (
        col(f"{side}_{field}") for field in ("px", "sz", "worth")
    )

    def fill_level(acc: Column, i: Column) -> Column:
        remaining_usd, filled = acc[0], acc[1]
        size = least(sizes[i], remaining_usd / prices[i])
        return when(
            remaining_usd > 0,
            F.array(remaining_usd - prices[i] * sizes[i], filled + size),
        ).otherwise(acc)

    final_state = aggregate(
        sequence(lit(0), F.size(prices) - 1), lit([float(order_usd), 0.0]), fill_level
    )
    # Compare as doubles, falling back to exact decimals when rounding error could change the result.
    near_threshold = F.abs(notional / order_usd - 1) < 1e-9
    fillable = coalesce(
        when(near_threshold, _exact_notional(side) >= order_usd), notional >= order_usd
    )
    return when(fillable, order_usd / final_state[1])


def _exact_notional(side: str) -> Column:
    # One digit below the maximum decimal precision, so that addition does not reduce the scale.
    addend_type = "decimal(37,20)"

    def add_notional(acc: Column, level: Column) -> Column:
        notional = exact_product(
            level["px"].try_cast(AMOUNT), level["sz"].try_cast(AMOUNT)
        )
        return acc.cast(addend_type) + notional.cast(addend_type)

    return aggregate(side, lit(0).cast(PRODUCT), add_notional)
