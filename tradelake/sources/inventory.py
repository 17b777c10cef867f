"""Lake inventory summaries, aggregated from the output of the dataset readers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct, size

from tradelake.functions.fills import fill_value
from tradelake.functions.money import exact_sum
from tradelake.functions.names import NATIVE_DEX, book_market, snapshot_sort_key
from tradelake.operators.rows import union_by_name


def fills_by_day(fills: DataFrame) -> DataFrame:
    """Aggregate fills, traders and fees per venue and partition date. Fees missing from a day's files are null."""
    return fills.groupBy("dex", "date").agg(
        count("*").alias("fill_count"),
        countDistinct("address").alias("traders"),
        exact_sum("fee").alias("fees"),
        exact_sum("deployer_fee").alias("deployer_fees"),
        exact_sum("priority_gas").alias("priority_gas"),
    )


def snapshot_files(snapshots: DataFrame) -> DataFrame:
    """Count rows and users per file in ``read_snapshots`` output, and flag the latest file for each date."""
    latest_snapshot = F.max(snapshot_sort_key()).over(Window.partitionBy("date"))
    return (
        snapshots.groupBy("date", "file_name", "block_number", "snapshot_ms")
        .agg(count("*").alias("row_count"), countDistinct("user").alias("users"))
        .withColumn("is_latest", col("file_name") == latest_snapshot["file_name"])
    )


def book_files(books: DataFrame, native_dex: str = NATIVE_DEX) -> DataFrame:
    """Return day, snapshot and price level counts and the time range per market in ``read_books`` output."""
    return books.groupBy("dex", "coin", book_market(native_dex).alias("market")).agg(
        countDistinct("date").alias("days"),
        count("*").alias("snapshots"),
        F.sum(size("bids.n") + size("asks.n")).alias("levels"),
        F.min("block_time_ms").alias("first_ms"),
        F.max("block_time_ms").alias("last_ms"),
    )


def fills_by_file(fills: DataFrame) -> DataFrame:
    """Aggregate row count, volume and fees of mirrored fills per venue, partition date and ``source_file``."""
    return fills.groupBy("dex", "date", "source_file").agg(
        count("*").alias("row_count"),
        F.sum(fill_value()).alias("volume_usd"),
        exact_sum("fee").alias("fees"),
    )


def market_inventory(fills: DataFrame, books: DataFrame) -> DataFrame:
    """Count fills, trades and books per ``dex`` and ``market``, with the trade ID range and max block number."""
    combined_df = union_by_name(
        [
            fills.select("dex", "market", "trade_id"),
            books.select("dex", "market", "block_number"),
        ]
    )
    return combined_df.groupBy("dex", "market").agg(
        count("trade_id").alias("fill_count"),
        countDistinct("trade_id").alias("trades"),
        count("block_number").alias("books"),
        F.min("trade_id").cast("decimal(20,0)").alias("min_trade_id"),
        F.max("trade_id").cast("decimal(20,0)").alias("max_trade_id"),
        F.max("block_number").cast("decimal(20,0)").alias("max_block_number"),
    )
