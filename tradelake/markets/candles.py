"""Time series, rollups and rankings from one-second candles."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, max_by, min_by

from tradelake.functions.money import exact_sum
from tradelake.functions.utc import DAY, HOUR, MINUTE, WEEK, bucket_start
from tradelake.operators.ranking import top_n_per_group
from tradelake.operators.rows import deduplicate_candles
from tradelake.sources.table import materialize

ROLLUP_INTERVALS = {"5m": 5 * MINUTE, "1h": HOUR, "1d": DAY, "1w": WEEK}


def deduplicate_bars(candles: DataFrame) -> DataFrame:
    """Deduplicate candles, keeping the columns needed for resampling."""
    return deduplicate_candles(
        candles, "open", "high", "low", "close", "volume", "volume_quote", "trade_count"
    )


def candle_series(candles: DataFrame) -> DataFrame:
    """Return each market's deduplicated bars in time order, ready to chart."""
    series = deduplicate_candles(
        candles, "open", "high", "low", "close", "volume", "trade_count"
    )
    return series.orderBy("coin", "timestamp")


def resample_candles(bars: DataFrame, width: timedelta) -> DataFrame:
    """Aggregate deduplicated bars into coarser ones, which can be resampled again. Empty buckets are omitted."""
    return bars.groupBy(
        "coin", bucket_start("timestamp", width).alias("timestamp")
    ).agg(
        min_by("open", "timestamp").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", "timestamp").alias("close"),
        exact_sum("volume").alias("volume"),
        exact_sum("volume_quote").alias("volume_quote"),
        F.sum("trade_count").alias("trade_count"),
    )


def publish_rollups(
    candles: DataFrame, root: str, intervals: Mapping[str, timedelta]
) -> dict[str, DataFrame]:
    """Write one candle table per interval to ``<root>/<name>`` and return the tables by name.

    Each is built from the coarsest existing rollup that evenly divides it, so raw candles are usually read once.
    """
    rollups: dict[str, DataFrame] = {}
    for name in sorted(intervals, key=intervals.get):
        finer_rollups = [
            bars
            for finer_name, bars in rollups.items()
            if not intervals[name] % intervals[finer_name]
        ]
        bars = finer_rollups[-1] if finer_rollups else deduplicate_bars(candles)
        rollups[name] = materialize(
            resample_candles(bars, intervals[name]), f"{root}/{name}"
        )
    return rollups


def top_markets(candles: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` (symbol, venue) pairs by quote volume per date partition, without deduplication."""
    volumes = candles.groupBy("date", "base_symbol", "dex").agg(
        exact_sum("volume_quote").alias("total_volume")
    )
    ranked = top_n_per_group(
        volumes, ["date"], [desc("total_volume"), "base_symbol", "dex"], n
    )
    return ranked.select("date", "rank", "base_symbol", "dex", "total_volume")
