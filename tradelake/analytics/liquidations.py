"""Historical liquidation cascades and liquidation risk under adverse price moves."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    countDistinct,
    count_if,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tradelake.functions.fills import fill_value
from tradelake.functions.money import sum_where
from tradelake.functions.margin import liquidation_distance
from tradelake.functions.utc import MINUTE, bucket_start
from tradelake.operators.rows import deduplicate_fills
from tradelake.operators.sessions import activity_spans, with_session

ADVERSE_MOVES_PERCENT = (1, 2, 5, 10, 20)


def liquidation_cascades(fills: DataFrame, gap: timedelta = MINUTE) -> DataFrame:
    """Sessionize each market's liquidations at most ``gap`` apart and report each cascade's size and price move."""
    liquidations = fills.filter("is_liquidation")
    cascades = with_session(activity_spans(liquidations, ["coin"], gap), ["coin"], gap)
    sort_key = struct("timestamp", "trade_id", "address")
    return (
        deduplicate_fills(liquidations, "coin", "timestamp", "side", "price", "size")
        .withColumn("bucket", bucket_start("timestamp", gap))
        .join(cascades.select("coin", "bucket", "session"), ["coin", "bucket"])
        .groupBy("coin", "session")
        .agg(
            F.min("timestamp").alias("started_at"),
            F.max("timestamp").alias("ended_at"),
            count("*").alias("fill_count"),
            countDistinct("address").alias("traders"),
            F.sum(fill_value()).alias("volume_usd"),
            sum_where(col("side") == "sell", fill_value()).alias("long_volume_usd"),
            min_by("price", sort_key).alias("first_price"),
            max_by("price", sort_key).alias("last_price"),
        )
        .drop("session")
    )


def liquidation_ladder(
    snapshots: DataFrame, moves_percent: Sequence[int] = ADVERSE_MOVES_PERCENT
) -> DataFrame:
    """Compute the positions and notional that each adverse move would liquidate, per snapshot, market and side."""

    def aggregate_risk(move_percent: int) -> Column:
        is_at_risk = liquidation_distance() <= move_percent / 100
        return struct(
            lit(move_percent).cast("long").alias("move_pct"),
            count("*").alias("positions"),
            count_if(is_at_risk).alias("positions_at_risk"),
            sum_where(is_at_risk, F.abs("notional")).alias("notional_at_risk"),
        )

    group_keys = ["date", "file_name", "market", "side"]
    return (
        snapshots.filter((col("size") != 0) & (col("notional") != 0))
        .withColumn("side", when(col("size") > 0, "long").otherwise("short"))
        .groupBy(*group_keys)
        .agg(array(*map(aggregate_risk, moves_percent)).alias("rungs"))
        .select(*group_keys, inline("rungs"))
    )
