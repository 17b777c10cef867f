"""Parsers for metadata that the exchange encodes only in file names and market names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    substring_index,
    when,
)

# Default venue for markets without a 'dex:' prefix. A source can override it.
NATIVE_DEX = "core"


def snapshot_millis() -> Column:
    """Extract epoch milliseconds from a ``file_name`` like '{block}_{epoch ms}.parquet', or null if absent."""
    return regexp_extract("file_name", r"_([0-9]+)\.parquet", 1).try_cast("long")


def snapshot_block() -> Column:
    """Extract the block number from a snapshot's ``file_name``, or null if absent."""
    return regexp_extract("file_name", r"^([0-9]+)_", 1).try_cast("long")


def snapshot_sort_key() -> Column:
    """Return a key that sorts a day's snapshots oldest to newest. File names without a timestamp sort first."""
    return struct(snapshot_millis().alias("snapshot_ms"), col("file_name"))


def book_coin() -> Column:
    """Return the stem of an order book's ``file_name``, without URL decoding."""
    return regexp_replace("file_name", r"\.parquet\z", "")


def book_market(native_dex: str = NATIVE_DEX) -> Column:
    """Return an order book's market name in the format used by fills and candles."""
    symbol = replace(book_coin(), lit("%2F"), lit("/"))
    return when(col("dex") == native_dex, symbol).otherwise(
        concat("dex", lit(":"), symbol)
    )


def parse_market_dex(native_dex: str = NATIVE_DEX) -> Column:
    """Extract the venue prefix from ``market``, defaulting to ``native_dex``."""
    has_prefix = col("market").contains(":")
    return when(has_prefix, substring_index("market", ":", 1)).otherwise(native_dex)
