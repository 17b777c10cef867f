"""Exposure and top holders from raw snapshots. A snapshot is a single file in a date partition."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from tradelake.functions.money import sum_where
from tradelake.operators.ranking import top_n_per_group

SNAPSHOT = ("date", "file_name")


def long_short_notional(positions: DataFrame) -> DataFrame:
    """Sum notional per day, market and side across all of the day's snapshots, preserving the stored signs."""
    return (
        positions.groupBy("date", "market")
        .agg(
            sum_where(col("size") > 0, col("notional")).alias("long_notional"),
            sum_where(col("size") < 0, col("notional")).alias("short_notional"),
            count("*").alias("positions"),
        )
        .orderBy("date", desc(col("long_notional") + F.abs("short_notional")), "market")
    )


def top_positions(positions: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` positions by absolute size per snapshot and market."""
    ranked = top_n_per_group(
        positions, [*SNAPSHOT, "market"], [desc(F.abs("size")), "user"], n
    )
    detail_columns = (
        "size",
        "notional",
        "entry_price",
        "liquidation_price",
        "leverage_type",
        "leverage",
    )
    return ranked.select(*SNAPSHOT, "market", "rank", "user", *detail_columns)


def top_accounts(accounts: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` accounts by value per snapshot. An account is one wallet on one venue."""
    ranked = top_n_per_group(
        accounts, SNAPSHOT, [desc("account_value"), "user", "dex"], n
    )
    detail_columns = ("account_value", "total_long_notional", "total_short_notional")
    return ranked.select(*SNAPSHOT, "rank", "user", "dex", *detail_columns)


def top_holders(balances: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` holders by balance per snapshot and token."""
    ranked = top_n_per_group(
        balances, [*SNAPSHOT, "token"], [desc("balance"), "user"], n
    )
    return ranked.select(*SNAPSHOT, "token", "rank", "user", "balance")
