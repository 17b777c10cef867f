"""Reconciliations between raw datasets that describe the same events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    floor,
    greatest,
    size,
    struct,
    unix_millis,
    when,
)

from tradelake.functions.fills import end_position
from tradelake.functions.money import TOTAL, exact_sum, sum_where
from tradelake.functions.names import NATIVE_DEX, parse_market_dex, snapshot_millis
from tradelake.functions.utc import DAY, MILLISECOND, SECOND, bucket_start
from tradelake.operators.rows import (
    union_by_name,
    deduplicate_candles,
    deduplicate_fills,
)
from tradelake.session import checkpoint

SIZE_TOLERANCE = 0.000001
NOTIONAL_TOLERANCE = 0.015


def reconcile_candles_with_fills(candles: DataFrame, fills: DataFrame) -> DataFrame:
    """Return the one-second intervals where a market's published candle does not match its taker fills."""
    fill_aggregates = (
        deduplicate_fills(fills.filter("crossed"), "coin", "timestamp", "price", "size")
        .groupBy("coin", bucket_start("timestamp", SECOND).alias("timestamp"))
        .agg(
            exact_sum("size").alias("fill_volume"),
            count("*").alias("fill_trades"),
            F.max("price").alias("fill_high"),
            F.min("price").alias("fill_low"),
        )
    )
    published_candles = deduplicate_candles(
        candles,
        "high",
        "low",
        col("volume").cast(TOTAL).alias("candle_volume"),
        col("trade_count").alias("candle_trades"),
    )
    volume_differs = (col("fill_volume") != col("candle_volume")) | (
        col("fill_trades") != col("candle_trades")
    )
    failure_reason = (
        when(col("candle_trades").isNull(), "no_candle")
        .when(col("fill_trades").isNull(), "no_fills")
        .when(volume_differs, "volume")
        .when(
            (col("high") != col("fill_high")) | (col("low") != col("fill_low")), "range"
        )
    )
    return (
        fill_aggregates.join(published_candles, ["coin", "timestamp"], "full")
        .withColumn("fault", failure_reason)
        .dropna(subset="fault")
        .select(
            "coin",
            "timestamp",
            "fault",
            "fill_volume",
            "candle_volume",
            "fill_trades",
            "candle_trades",
        )
    )


def reconcile_positions_with_fills(snapshots: DataFrame, fills: DataFrame) -> DataFrame:
    """Compare each position with the end position of the trader's latest fill as of the snapshot.

    Returns match counts per snapshot and market. Files without a timestamp in their name cannot be
    ordered against fills and are skipped.
    """
    timestamped_snapshots = snapshots.withColumn("millis", snapshot_millis()).dropna(
        subset="millis"
    )
    positions = timestamped_snapshots.select(
        "date", "file_name", "user", "market", "size", "millis"
    )
    # The default RANGE window frame includes ties, so a fill at exactly the snapshot time is included.
    last_fill = F.max("fill").over(
        Window.partitionBy("user", "market").orderBy("millis")
    )
    size_diff = F.abs(col("size") - col("fill.position"))
    return (
        union_by_name([positions, _last_fill_per_interval(positions, fills)])
        .withColumn("fill", last_fill)
        .dropna(subset="file_name")
        .groupBy("date", "file_name", "market")
        .agg(
            count("*").alias("positions"),
            count_if(size_diff <= SIZE_TOLERANCE).alias("matched"),
            count_if(size_diff > SIZE_TOLERANCE).alias("mismatched"),
            count_if(col("fill").isNull()).alias("without_fills"),
        )
    )


def reconcile_accounts_with_positions(
    accounts: DataFrame, snapshots: DataFrame, native_dex: str = NATIVE_DEX
) -> DataFrame:
    """Return accounts whose reported long and short notional do not match their positions."""
    join_keys = ["date", "file_name", "user", "dex"]
    position_totals = (
        snapshots.withColumn("dex", parse_market_dex(native_dex))
        .groupBy(*join_keys)
        .agg(
            sum_where(col("size") > 0, col("notional")).alias("position_long"),
            sum_where(col("size") < 0, col("notional")).alias("position_short"),
        )
    )
    account_totals = accounts.withColumnsRenamed(
        {"total_long_notional": "account_long", "total_short_notional": "account_short"}
    )
    has_reported_notional = (col("account_long") != 0) | (col("account_short") != 0)
    notional_diffs = (
        F.abs(col(f"position_{side}") - col(f"account_{side}"))
        for side in ("long", "short")
    )
    failure_reason = (
        when(col("account_long").isNull(), "no_account")
        .when(col("position_long").isNull() & has_reported_notional, "no_positions")
        .when(greatest(*notional_diffs) > NOTIONAL_TOLERANCE, "totals")
    )
    return (
        position_totals.join(account_totals, join_keys, "full")
        .withColumn("fault", failure_reason)
        .dropna(subset="fault")
        .select(
            *join_keys,
            "fault",
            "position_long",
            "position_short",
            "account_long",
            "account_short",
        )
    )


def _last_fill_per_interval(snapshots: DataFrame, fills: DataFrame) -> DataFrame:
    """Return each position's last ``fill`` in every interval bounded by snapshot times or midnight.

    Only these fills can be the latest as of a snapshot, so even the most active position is reduced to a few
    rows per day. Snapshot times are checkpointed first so Spark can choose a join strategy from their actual size.
    """
    epoch_day = floor(col("millis") / (DAY // MILLISECOND))
    snapshot_times = checkpoint(
        snapshots.groupBy(epoch_day.alias("day")).agg(
            collect_set("millis").alias("times")
        )
    )
    interval_index = size(
        F.filter("times", lambda snapshot_time: snapshot_time < col("millis"))
    )
    fill = struct("millis", "trade_id", end_position().cast("double").alias("position"))
    return (
        fills.withColumn("millis", unix_millis("timestamp"))
        .withColumn("day", epoch_day)
        .join(snapshot_times, "day", "left")
        .groupBy(
            col("address").alias("user"),
            col("coin").alias("market"),
            "day",
            interval_index,
        )
        .agg(F.max(fill).alias("fill"))
        .select("user", "market", "fill.millis", "fill")
    )
