"""Deduplication and small join, union and explode helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, struct
from pyspark.sql.types import StructType

FILL_KEY = ("trade_id", "address")
CANDLE_KEY = ("coin", "timestamp")
BOOK_KEY = ("dex", "file_name", "block_time_ms")


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one arbitrary row per key. About twice as fast as ``dropDuplicates`` on wide rows with strings."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(keys[0]))
    return df.withColumn("_copy", row_number).filter(col("_copy") == 1).drop("_copy")


def deduplicate_fills(fills: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate fills, returning the key and the given columns.

    Rows that share a key are exact duplicates, so a distinct over a few columns is enough. Only those columns
    are read and shuffled, and partial aggregation reduces heavy duplication before the shuffle.
    """
    return fills.select(*FILL_KEY, *columns).distinct()


def deduplicate_candles(candles: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate candles, returning the key and the given columns."""
    return candles.select(*CANDLE_KEY, *columns).distinct()


def deduplicate_books(books: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate order books, returning the key and the given columns."""
    return books.select(*BOOK_KEY, *columns).distinct()


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with one row per key, allowing Spark to split skewed keys. The join is null-safe.

    AQE splits a skewed key only if both sides come directly from a shuffle, which is not true of an aggregate
    on the same keys. Joining on a struct of the keys forces a separate shuffle for that side.
    """
    join_key = struct(*keys)
    joined = df.withColumn("_key", join_key).join(
        lookup.withColumn("_key", join_key).drop(*keys), "_key", how
    )
    return joined.drop("_key")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_literals(values: Iterable[int]) -> Column:
    """Explode a short list of integers into a bigint column, producing one row per value."""
    return explode(lit(list(values)).cast("array<bigint>"))


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .select(*(lit(None).cast(f.dataType).alias(f.name) for f in schema))
        .limit(0)
    )
