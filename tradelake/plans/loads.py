"""Load the fills and positions staging tables from raw data."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from tradelake.defaults import LOOKBACK_DAYS
from tradelake.models.staging import STAGED_FILL_KEY, stage_fills, stage_positions
from tradelake.operators.merge import merge_into
from tradelake.sources.catalog import Source, SourceLike
from tradelake.sources.reader import read_dataset
from tradelake.sources.table import Table


def lookback(source: SourceLike, as_of: date, days: int = LOOKBACK_DAYS) -> Source:
    """Restrict the source to date partitions on or after ``as_of`` minus ``days``, with no upper bound."""
    return Source.of(source).since(as_of - timedelta(days=days))


def high_water_mark(table: Table) -> int | None:
    """Return the latest staged fill timestamp in epoch microseconds, reading only the latest partition."""
    latest_day = table.partitions()[-1:]
    return (
        table.read(latest_day).agg(unix_micros(F.max("timestamp"))).first()[0]
        if latest_day
        else None
    )


def after_high_water_mark(fills: DataFrame, watermark: int) -> DataFrame:
    """Return fills strictly after the high-water mark. The scan skips older files using footer statistics."""
    return fills.filter(col("timestamp") > timestamp_micros(lit(watermark)))


def load_fills(
    source: SourceLike,
    table: Table,
    as_of: date,
    lookback_days: int = LOOKBACK_DAYS,
    full_refresh: bool = False,
) -> None:
    """Load perp fills into the staging table.

    A full refresh, or a run against an empty table, loads the lookback window. Other runs incrementally load
    fills after the high-water mark and delete nothing. Late-arriving fills at or before the mark are
    therefore missed; ``tradelake.streaming`` provides a load that handles them.
    """
    watermark = None if full_refresh else high_water_mark(table)
    if watermark is None:
        recent_fills = read_dataset(
            table.spark, lookback(source, as_of, lookback_days), "perp_fills"
        )
        table.replace(stage_fills(recent_fills))
    else:
        new_fills = after_high_water_mark(
            read_dataset(table.spark, source, "perp_fills"), watermark
        )
        merge_into(table, stage_fills(new_fills), STAGED_FILL_KEY)


def backfill_fills(
    source: SourceLike, table: Table, first_day: date | None, last_day: date | None
) -> None:
    """Append missing perp fills from a range of date partitions, leaving existing fills unchanged.

    Fills in earlier partitions are also loaded if they are after the high-water mark, because the daily load
    would skip them once the mark advances.
    """
    source = Source.of(source)
    fills = read_dataset(
        table.spark, source.until(last_day) if last_day else source, "perp_fills"
    )
    if first_day:
        after_watermark = col("timestamp") > timestamp_micros(
            lit(high_water_mark(table)).cast("long")
        )
        fills = fills.filter((col("date") >= first_day) | after_watermark)
    missing = stage_fills(fills)
    if not table.is_empty():
        missing = missing.join(table.read(), list(STAGED_FILL_KEY), "left_anti").select(
            *missing.columns
        )
    table.append(missing)


def load_positions(
    source: SourceLike, table: Table, as_of: date, lookback_days: int = LOOKBACK_DAYS
) -> None:
    """Overwrite the staged positions with those in the lookback window, dropping older days."""
    snapshots = read_dataset(
        table.spark, lookback(source, as_of, lookback_days), "perp_snapshots"
    )
    table.replace(stage_positions(snapshots))
