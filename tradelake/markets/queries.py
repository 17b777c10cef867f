"""Market reports over a data source. Omit ``coin``, ``market`` or ``token`` to report on all of them.

Time ranges filter on event time only, so late-arriving rows are included regardless of their date partition.
Files outside the range are skipped using footer statistics; a ``Source`` with days set also prunes partitions.
"""

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tradelake.functions.utc import HOUR, MINUTE, epoch_millis, instant
from tradelake.markets import books, candles, fills, snapshots
from tradelake.operators.rows import union_by_name
from tradelake.session import new_checkpoint_path
from tradelake.sources.catalog import SourceLike
from tradelake.sources.reader import read_books, read_dataset

TOP_N = 20


def fill_tape(
    spark: SparkSession,
    source: SourceLike,
    coin: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Return each market's fills numbered in time order, optionally for a single date partition."""
    return fills.fill_tape(
        _filter_by_values(read_dataset(spark, source, "fills"), coin=coin, date=day)
    )


def first_fills(
    spark: SparkSession, source: SourceLike, coin: str | None = None, n: int = TOP_N
) -> DataFrame:
    """Return the earliest fills per market and date partition, as a smoke test of incoming data."""
    return fills.first_fills(
        _filter_by_values(read_dataset(spark, source, "fills"), coin=coin), n
    )


def liquidations_between(
    spark: SparkSession, source: SourceLike, start: datetime, end: datetime
) -> DataFrame:
    """Return the fills of liquidated wallets on all venues in ``[start, end)``, without deduplication."""
    return _filter_time_range(
        read_dataset(spark, source, "perp_fills", "liquidations"), start, end
    )


def market_volume(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute daily perp volume and fill count by symbol and venue, counting both sides of each trade."""
    return fills.market_volume(read_dataset(spark, source, "perp_fills"))


def one_sided_volume(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute daily volume per market without double counting the maker and taker sides."""
    return fills.one_sided_volume(read_dataset(spark, source, "fills"))


def spot_activity(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Aggregate daily spot trading activity by pair."""
    return fills.spot_activity(read_dataset(spark, source, "spot_fills"))


def candle_series(
    spark: SparkSession, source: SourceLike, coin: str | None = None
) -> DataFrame:
    """Return each market's one-second OHLCV series in time order."""
    return candles.candle_series(_read_candles(spark, source, coin))


def candles_between(
    spark: SparkSession,
    source: SourceLike,
    start: datetime,
    end: datetime,
    coin: str | None = None,
) -> DataFrame:
    """Return each market's one-second candles in ``[start, end)``, without deduplication."""
    return _filter_time_range(_read_candles(spark, source, coin), start, end).orderBy(
        "coin", "timestamp"
    )


def resample_candles(
    spark: SparkSession,
    source: SourceLike,
    width: timedelta = HOUR,
    coin: str | None = None,
) -> DataFrame:
    """Resample candles to the interval ``width``, hourly by default."""
    return candles.resample_candles(
        candles.deduplicate_bars(_read_candles(spark, source, coin)), width
    )


def resample_candles_minute(
    spark: SparkSession, source: SourceLike, coin: str | None = None
) -> DataFrame:
    """Resample candles to one-minute intervals."""
    return resample_candles(spark, source, MINUTE, coin)


def resample_candles_rollups(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    intervals: Mapping[str, timedelta] = candles.ROLLUP_INTERVALS,
) -> DataFrame:
    """Publish one candle table per interval under ``target`` and return their union with a ``bar_size`` column."""
    target = target or new_checkpoint_path(spark, "candles")
    rollups = candles.publish_rollups(
        read_dataset(spark, source, "candles"), target, intervals
    )
    return union_by_name(
        bars.select(lit(name).alias("bar_size"), "*") for name, bars in rollups.items()
    )


def top_markets(spark: SparkSession, source: SourceLike, n: int = TOP_N) -> DataFrame:
    """Return each day's top markets by quote volume."""
    return candles.top_markets(read_dataset(spark, source, "candles"), n)


def long_short_notional(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute long and short notional per market and day from the raw snapshots."""
    return snapshots.long_short_notional(read_dataset(spark, source, "perp_snapshots"))


def top_positions(
    spark: SparkSession, source: SourceLike, market: str | None = None, n: int = TOP_N
) -> DataFrame:
    """Return the largest positions per snapshot and market."""
    return snapshots.top_positions(
        _filter_by_values(read_dataset(spark, source, "perp_snapshots"), market=market),
        n,
    )


def top_accounts(spark: SparkSession, source: SourceLike, n: int = TOP_N) -> DataFrame:
    """Return the largest accounts by value per snapshot."""
    return snapshots.top_accounts(read_dataset(spark, source, "account_values"), n)


def top_holders(
    spark: SparkSession, source: SourceLike, token: str | None = None, n: int = TOP_N
) -> DataFrame:
    """Return the largest holders per snapshot and token."""
    return snapshots.top_holders(
        _filter_by_values(read_dataset(spark, source, "spot_snapshots"), token=token), n
    )


def top_of_book(
    spark: SparkSession, source: SourceLike, coin: str | None = None
) -> DataFrame:
    """Return the best bid, best ask, spread and mid price of each order book."""
    return books.top_of_book(read_books(spark, source, coin))


def best_quotes_between(
    spark: SparkSession,
    source: SourceLike,
    start: datetime,
    end: datetime,
    coin: str | None = None,
) -> DataFrame:
    """Return each market's best quotes as strings from ``start`` to ``end``, inclusive."""
    in_range = col("block_time_ms").between(epoch_millis(start), epoch_millis(end))
    return books.best_quotes(read_books(spark, source, coin).filter(in_range))


def book_depth(
    spark: SparkSession, source: SourceLike, coin: str | None = None, bps: int = 10
) -> DataFrame:
    """Compute USD depth within ``bps`` basis points of the mid price on both sides of each order book."""
    return books.book_depth(read_books(spark, source, coin), bps)


def book_levels(
    spark: SparkSession, source: SourceLike, coin: str | None = None
) -> DataFrame:
    """Explode order books into one row per price level."""
    return books.book_levels(read_books(spark, source, coin))


def spread_by_coin(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute the average spread and mid price per market and day."""
    return books.spread_by_coin(read_books(spark, source))


def book_sweep_cost(
    spark: SparkSession,
    source: SourceLike,
    order_sizes: Sequence[int] = (1_000, 10_000, 100_000),
) -> DataFrame:
    """Estimate the slippage of market orders of the given USD sizes against each market's visible depth."""
    return books.book_sweep_cost(read_books(spark, source), order_sizes)


def _read_candles(
    spark: SparkSession, source: SourceLike, coin: str | None
) -> DataFrame:
    return _filter_by_values(read_dataset(spark, source, "candles"), coin=coin)


def _filter_by_values(df: DataFrame, **filters: object) -> DataFrame:
    for column, value in filters.items():
        if value is not None:
            df = df.filter(col(column) == value)
    return df


def _filter_time_range(df: DataFrame, start: datetime, end: datetime) -> DataFrame:
    return df.filter(
        (col("timestamp") >= instant(start)) & (col("timestamp") < instant(end))
    )
