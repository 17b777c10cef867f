"""Market structure metrics and cross-market comparisons.

Three of these reports compare market pairs. Their inputs are pre-aggregated to one row per market and day,
minute or basket, so the cost of pairing scales with the number of markets rather than the number of trades.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    countDistinct,
    count_if,
    covar_samp,
    datediff,
    desc,
    explode,
    lag,
    lit,
    log,
    max_by,
    pmod,
    posexplode,
    size,
    sort_array,
    stddev_samp,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tradelake.functions.fills import exact_fill_value, fill_value
from tradelake.functions.money import sum_where
from tradelake.functions.names import NATIVE_DEX, book_market
from tradelake.functions.quotes import spread
from tradelake.functions.utc import MINUTE, bucket_start, utc_day
from tradelake.models.staging import stage_positions
from tradelake.operators.ranking import with_rank
from tradelake.operators.rows import (
    explode_literals,
    deduplicate_books,
    deduplicate_fills,
)
from tradelake.session import checkpoint

PAIRING_SHARDS = 16
MIN_COMMON_DAYS = 3


def market_concentration(fills: DataFrame) -> DataFrame:
    """Compute volume concentration per market: top-trader shares, Herfindahl index and Gini coefficient."""
    volumes = (
        deduplicate_fills(fills, "coin", "price", "size")
        .groupBy("coin", "address")
        .agg(F.sum(exact_fill_value()).cast("double").alias("volume"))
        .filter(col("volume") > 0)
    )
    volume = col("volume")
    rank = col("rank")
    total = F.sum("volume")
    return (
        with_rank(volumes, ["coin"], [desc("volume"), "address"])
        .groupBy("coin")
        .agg(
            count("*").alias("traders"),
            total.alias("volume_usd"),
            (F.max(volume) / total).alias("top_1_share"),
            (sum_where(rank <= 10, volume) / total).alias("top_10_share"),
            (F.sum(volume * volume) / (total * total)).alias("hhi"),
            (
                F.sum((col("group_size") + 1 - 2 * rank) * volume)
                / (count("*") * total)
            ).alias("gini"),
        )
    )


def market_trader_overlap(fills: DataFrame) -> DataFrame:
    """Count shared traders per market pair. Wallets that trade the same markets are grouped into one basket."""
    baskets = checkpoint(
        fills.groupBy("address")
        .agg(sort_array(collect_set("coin")).alias("coins"))
        .groupBy("coins")
        .agg(count("*").alias("wallets"))
    )
    exploded_baskets = baskets.select("*", posexplode("coins").alias("index", "coin_a"))
    trader_counts = exploded_baskets.groupBy("coin_a").agg(
        F.sum("wallets").alias("traders_a")
    )
    overlap_counts = (
        exploded_baskets.withColumn(
            "coin_b", explode(F.slice("coins", col("index") + 2, size("coins")))
        )
        .groupBy("coin_a", "coin_b")
        .agg(F.sum("wallets").alias("shared_traders"))
    )
    union_size = col("traders_a") + col("traders_b") - col("shared_traders")
    return (
        overlap_counts.join(trader_counts, "coin_a")
        .join(trader_counts.toDF("coin_b", "traders_b"), "coin_b")
        .select("coin_a", "coin_b", "traders_a", "traders_b", "shared_traders")
        .withColumn("jaccard", col("shared_traders") / union_size)
    )


def market_daily_report(
    fills: DataFrame,
    candles: DataFrame,
    snapshots: DataFrame,
    books: DataFrame,
    native_dex: str = NATIVE_DEX,
) -> DataFrame:
    """Report trading activity, closing price, open interest and spread for each market and day with fills."""
    join_keys = ["market", "trade_date"]
    market = col("coin").alias("market")
    trade_date = utc_day().alias("trade_date")
    activity = (
        deduplicate_fills(
            fills,
            market,
            trade_date,
            "crossed",
            "is_liquidation",
            fill_value().alias("value"),
        )
        .groupBy(*join_keys)
        .agg(
            countDistinct("address").alias("traders"),
            sum_where(col("crossed"), col("value")).alias("taker_volume_usd"),
            count_if("is_liquidation").alias("liquidations"),
        )
    )
    closes = candles.groupBy(market, trade_date).agg(_latest_close())
    open_interest = (
        stage_positions(snapshots)
        .groupBy("market", col("snapshot_date").alias("trade_date"))
        .agg(F.sum(F.abs("notional")).alias("gross_oi_usd"))
    )
    spreads = (
        deduplicate_books(books, "date", spread().alias("spread"))
        .groupBy(
            book_market(native_dex).alias("market"), col("date").alias("trade_date")
        )
        .agg(avg("spread").alias("avg_spread"))
    )
    return (
        activity.join(closes, join_keys, "left")
        .join(open_interest, join_keys, "left")
        .join(spreads, join_keys, "left")
    )


def cross_dex_basis(candles: DataFrame) -> DataFrame:
    """Compute daily basis statistics from the minute closes of perps with the same symbol on different venues."""
    closes = (
        candles.filter((col("asset_class") == "perp") & (col("close") > 0))
        .groupBy("coin", bucket_start("timestamp", MINUTE).alias("minute"))
        .agg(max_by(struct("base_symbol", "dex", "close"), "timestamp").alias("bar"))
        .select("coin", "minute", "bar.*")
    )
    basis_bps = (
        10_000 * (col("close_a") - col("close_b")).cast("double") / col("close_b")
    )
    return (
        _build_market_pairs(closes, "base_symbol", "minute")
        .filter(col("dex_a") != col("dex_b"))
        .groupBy("coin_a", "coin_b", utc_day("minute").alias("trade_date"))
        .agg(
            count("*").alias("minutes"),
            avg(basis_bps).alias("avg_basis_bps"),
            F.max(F.abs(basis_bps)).alias("max_abs_basis_bps"),
        )
    )


def return_correlation(candles: DataFrame) -> DataFrame:
    """Compute the volatility and correlation of daily log returns for each market pair over their common days."""
    closes = (
        candles.filter(col("close") > 0)
        .groupBy("coin", utc_day().alias("day"))
        .agg(_latest_close())
    )
    window = Window.partitionBy("coin").orderBy("day")
    close = col("close").cast("double")
    is_next_day = datediff("day", lag("day").over(window)) == 1
    returns = closes.select(
        "coin",
        "day",
        when(is_next_day, log(close / lag(close).over(window))).alias("return"),
    )
    stddev_a = stddev_samp("return_a")
    stddev_b = stddev_samp("return_b")
    return (
        _build_market_pairs(returns.dropna(), "day", shards=PAIRING_SHARDS)
        .groupBy("coin_a", "coin_b")
        .agg(
            count("*").alias("days"),
            stddev_a.alias("volatility_a"),
            stddev_b.alias("volatility_b"),
            try_divide(covar_samp("return_a", "return_b"), stddev_a * stddev_b).alias(
                "correlation"
            ),
        )
        .filter(col("days") >= MIN_COMMON_DAYS)
    )


def _latest_close() -> Column:
    return max_by("close", "timestamp").alias("close")


def _build_market_pairs(df: DataFrame, *join_keys: str, shards: int = 1) -> DataFrame:
    """Self-join on ``join_keys`` to build market pairs, suffixing non-key columns with ``_a`` and ``_b``.

    The join is salted to distribute each key's pairs across ``shards`` buckets.
    """
    left, right = (
        df.withColumnsRenamed(
            {c: f"{c}_{side}" for c in df.columns if c not in join_keys}
        )
        for side in "ab"
    )
    left = left.withColumn("shard", pmod(xxhash64("coin_a"), lit(shards)))
    right = right.withColumn("shard", explode_literals(range(shards)))
    return left.join(right, [*join_keys, "shard"]).filter(col("coin_a") < col("coin_b"))
