"""Incremental merge logic that applies new, deduplicated fills to each streaming table."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    countDistinct,
    count_if,
    lit,
    pmod,
    struct,
    window,
    xxhash64,
)

from tradelake.functions.fills import end_position, exact_fill_value
from tradelake.functions.money import TOTAL, exact_sum
from tradelake.functions.utc import (
    DAY,
    MINUTE,
    bucket_start,
    shift_timestamp,
    utc_day,
    utc_midnight,
)
from tradelake.models.traders import merge_daily_aggregates, trader_daily
from tradelake.operators.rows import union_by_name
from tradelake.operators.sessions import activity_spans, with_session
from tradelake.sources.table import Table, get_source_files
from tradelake.streaming.runner import PendingFills, TableUpdate

SESSION_GAP = 30 * MINUTE
POSITION_KEY = ["trader", "coin"]
# Determines the table's partition layout: changing it requires rerunning the job from scratch.
TRADER_BUCKETS = 16
ALERT_WINDOW = "5 minutes"
ALERT_SLIDE = "1 minute"
ALERT_MIN_TRADERS = 2


def daily_activity(table: Table, new: PendingFills) -> TableUpdate:
    """Merge the new fills into the existing daily aggregates for the affected dates."""
    staged_fills = new.fills.withColumnRenamed("address", "trader").withColumn(
        "volume_usd", exact_fill_value()
    )
    return TableUpdate(
        merge_daily_aggregates(
            _union_stored_partitions(trader_daily(staged_fills), table, new.days)
        ),
        new.days,
    )


def minute_candles(table: Table, new: PendingFills) -> TableUpdate:
    """Merge each new fill into its one-minute candle as a single-fill bar. Candles store their first and last fills."""
    fill_struct = struct("timestamp", "trade_id", "address", "price")
    new_bars = new.fills.select(
        "trade_date",
        "coin",
        bucket_start("timestamp", MINUTE).alias("timestamp"),
        fill_struct.alias("first"),
        fill_struct.alias("last"),
        col("price").alias("high"),
        col("price").alias("low"),
        col("size").alias("volume"),
        exact_fill_value().alias("volume_quote"),
        lit(1).alias("trade_count"),
    )
    merged_df = (
        _union_stored_partitions(new_bars, table, new.days)
        .groupBy("trade_date", "coin", "timestamp")
        .agg(
            *(F.min(name).alias(name) for name in ("first", "low")),
            *(F.max(name).alias(name) for name in ("last", "high")),
            *(F.sum(name).alias(name) for name in ("volume_quote", "trade_count")),
            exact_sum("volume").alias("volume"),
        )
    )
    return TableUpdate(merged_df, new.days)


def live_positions(table: Table, new: PendingFills) -> TableUpdate:
    """Upsert positions, scanning only the batch's trader buckets and rewriting only files with a changed position."""
    updates_df = new.fills.select(
        col("address").alias("trader"),
        "coin",
        struct(
            "timestamp",
            "trade_id",
            "price",
            end_position().cast(TOTAL).alias("position"),
        ).alias("last"),
        lit(1).alias("fill_count"),
        "realized_pnl",
        pmod(xxhash64("address"), lit(TRADER_BUCKETS)).alias("bucket"),
        lit(table.version().number + 1).alias("changed_in"),
    )
    affected_files = []
    if not table.is_empty():
        existing_df = table.read_with_files(table.partitions_of(updates_df))
        affected_files = get_source_files(
            existing_df.join(
                updates_df.select(*POSITION_KEY).distinct(), POSITION_KEY, "left_semi"
            )
        )
    merged_df = (
        _union_stored_files(updates_df, table, affected_files)
        .groupBy("bucket", *POSITION_KEY)
        .agg(
            *(F.max(name).alias(name) for name in ("last", "changed_in")),
            F.sum("fill_count").alias("fill_count"),
            exact_sum("realized_pnl").alias("realized_pnl"),
        )
    )
    return TableUpdate(merged_df, files=affected_files)


def trader_sessions(table: Table, new: PendingFills) -> TableUpdate:
    """Merge the new fills with existing sessions within the session gap, rewriting only the affected files."""
    agg_exprs = {
        "fill_count": count("*"),
        "taker_fills": count_if("crossed"),
        "volume_usd": F.sum(exact_fill_value()),
    }
    fills = new.fills.withColumnRenamed("address", "trader")
    spans = activity_spans(
        fills,
        ["trader"],
        SESSION_GAP,
        *(expr.alias(name) for name, expr in agg_exprs.items()),
    )
    affected_files = (
        _find_files_within_session_gap(table, spans, new.days)
        if new.days and not table.is_empty()
        else []
    )
    sessions = (
        with_session(
            _union_stored_files(spans, table, affected_files), ["trader"], SESSION_GAP
        )
        .groupBy("trader", "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *(F.sum(name).alias(name) for name in agg_exprs),
        )
    )
    return TableUpdate(
        sessions.drop("session").withColumn("end_date", utc_day("ended_at")),
        files=affected_files,
    )


def liquidation_windows(table: Table, new: PendingFills) -> TableUpdate:
    """Recompute the sliding windows around the affected dates, because distinct trader counts are not additive."""
    # A window that starts just before midnight includes fills from the next day.
    start_days = {*new.days, *(day - DAY for day in new.days)}
    windows = (
        new.seen.read(start_days | {day + DAY for day in start_days})
        .groupBy("coin", window("timestamp", ALERT_WINDOW, ALERT_SLIDE))
        .agg(
            count("*").alias("liquidations"),
            countDistinct("address").alias("traders"),
            F.sum(exact_fill_value()).cast("double").alias("volume_usd"),
        )
        .select(
            "coin",
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            "liquidations",
            "traders",
            "volume_usd",
            (col("traders") >= ALERT_MIN_TRADERS).alias("alert"),
            utc_day("window.start").alias(table.partition_by),
        )
    )
    return TableUpdate(
        windows.filter(col(table.partition_by).isin(start_days)), start_days
    )


def _union_stored_partitions(
    df: DataFrame, table: Table, partitions: Iterable
) -> DataFrame:
    return df if table.is_empty() else union_by_name([df, table.read(partitions)])


def _union_stored_files(df: DataFrame, table: Table, files: list[str]) -> DataFrame:
    return union_by_name([df, table.read_files(files)]) if files else df


def _find_files_within_session_gap(
    sessions_table: Table, spans: DataFrame, days: list[date]
) -> list[str]:
    """Return the files containing a session within ``SESSION_GAP`` of a new activity span for the same trader."""
    candidate_partitions = [
        day for day in sessions_table.partitions() if day >= str(min(days) - DAY)
    ]
    starts_before_cutoff = col("started_at") < shift_timestamp(
        utc_midnight(lit(max(days) + DAY)), SESSION_GAP
    )
    padded_spans = spans.select(
        "trader",
        shift_timestamp("started_at", -SESSION_GAP),
        shift_timestamp("ended_at", SESSION_GAP),
    )
    join_condition = (col("trader") == col("mover")) & (col("ended_at") >= col("low"))
    join_condition &= col("started_at") <= col("high")
    existing_df = sessions_table.read_with_files(candidate_partitions).filter(
        starts_before_cutoff
    )
    return get_source_files(
        existing_df.join(
            padded_spans.toDF("mover", "low", "high"), join_condition, "left_semi"
        )
    )
