"""Trade tapes and volumes from raw fills. Each trade has two fills, one per side."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, countDistinct, desc, lit

from tradelake.functions.fills import exact_fill_value, fill_value
from tradelake.functions.money import exact_sum, sum_where
from tradelake.functions.utc import utc_day
from tradelake.operators.ranking import top_n_per_group
from tradelake.operators.rows import deduplicate_fills
from tradelake.operators.timeline import (
    distinct_by_slice,
    with_running_aggregates,
    cumulative_agg,
)

TAPE_ORDER = ("timestamp", "trade_id", "address")


def fill_tape(fills: DataFrame) -> DataFrame:
    """Return each market's distinct fills in time order, with a 1-based ``tape_position``."""
    row_number = cumulative_agg(F.sum, lit(1))
    # A distinct requires all columns in both the counting and numbering passes, so they share its scan and shuffle.
    deduped = distinct_by_slice(fills, ["coin"], TAPE_ORDER)
    return with_running_aggregates(
        deduped, ["coin"], TAPE_ORDER, sort=True, tape_position=row_number
    )


def first_fills(fills: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` earliest fills per market and date partition."""
    deduped = deduplicate_fills(
        fills, "coin", "date", "side", "price", "size", "timestamp"
    )
    ranked = top_n_per_group(deduped, ["coin", "date"], TAPE_ORDER, n)
    return ranked.select("coin", "date", "rank", "side", "price", "size", "timestamp")


def market_volume(fills: DataFrame) -> DataFrame:
    """Compute raw volume and row count per date partition, symbol and venue: about twice the one-sided totals."""
    return (
        fills.groupBy("date", "base_symbol", "dex")
        .agg(
            exact_sum(exact_fill_value()).alias("volume_usd"),
            count("*").alias("trades"),
        )
        .orderBy("date", desc("volume_usd"), asc_nulls_last("base_symbol"), "dex")
    )


def one_sided_volume(fills: DataFrame) -> DataFrame:
    """Compute one-sided daily volume per market, both as taker volume and as half of total volume.

    The two differ when one side of a trade is missing or its sides do not match.
    """
    deduped = deduplicate_fills(
        fills,
        "coin",
        "crossed",
        utc_day().alias("trade_date"),
        fill_value().alias("value"),
    )
    return deduped.groupBy("trade_date", "coin").agg(
        countDistinct("trade_id").alias("trades"),
        sum_where(col("crossed"), col("value")).alias("taker_volume_usd"),
        (F.sum("value") / 2).alias("halved_volume_usd"),
    )


def spot_activity(fills: DataFrame) -> DataFrame:
    """Compute row count and total size per date partition and pair, without deduplication, most active pair first."""
    return (
        fills.groupBy("date", "base_symbol", "quote_symbol")
        .agg(count("*").alias("trades"), exact_sum("size").alias("total_size"))
        .orderBy("date", desc("trades"), asc_nulls_last("base_symbol"), "quote_symbol")
    )
