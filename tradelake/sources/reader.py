"""Single entry point for reading raw data from a lake or a folder of tables."""

from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from tradelake.functions.fills import get_subset_filters
from tradelake.functions.names import (
    book_coin,
    snapshot_block,
    snapshot_millis,
    snapshot_sort_key,
)
from tradelake.operators.rows import empty_dataframe
from tradelake.sources.catalog import DATASETS, Source, SourceLike, find_dataset
from tradelake.sources.lake import Lake, venue_column
from tradelake.sources.schemas import resolve_read_schema


def read_dataset(
    spark: SparkSession,
    source: SourceLike,
    name: str,
    subset: str = "all",
    file_names: Sequence[str] | None = None,
) -> DataFrame:
    """Read a raw dataset with its declared schema, without deduplicating.

    ``source`` is a path, or a ``Source`` that also filters by venue and date. ``subset`` selects a
    subset of perp or spot fills, and ``file_names`` selects specific snapshot or order book files.
    """
    source = Source.of(source)
    dataset = find_dataset(name, subset)
    lake = Lake(spark, source)
    table_path = "fills.parquet" if dataset.asset_class else f"{name}.parquet"
    if lake.files.exists(table_path):
        schema = resolve_read_schema(
            dataset.schema, map(lake.files.parquet_columns, [table_path])
        )
        df = spark.read.schema(schema).parquet(lake.files.url(table_path))
    elif not lake.exists():
        raise FileNotFoundError(f"{source.root} is no lake and holds no {table_path}")
    else:
        df = lake.scan(dataset, subset, file_names)
    if dataset.asset_class:
        df = df.filter(get_subset_filters(dataset.asset_class)[subset])
    if file_names is not None:
        df = df.filter(col("file_name").isin(list(file_names)))
    return _apply_source_filters(df, source)


def read_datasets(
    spark: SparkSession, source: SourceLike, *names: str
) -> dict[str, DataFrame]:
    """Read multiple raw datasets into a dict keyed by name."""
    return {name: read_dataset(spark, source, name) for name in names}


def register_dataset_views(spark: SparkSession, source: SourceLike) -> None:
    """Register each raw dataset as a temp view of the same name, skipping missing tables."""
    for name in DATASETS:
        with suppress(FileNotFoundError):
            read_dataset(spark, source, name).createOrReplaceTempView(name)


def read_snapshots(spark: SparkSession, source: SourceLike, name: str) -> DataFrame:
    """Read a snapshot dataset with ``block_number`` and ``snapshot_ms`` parsed from the file names."""
    parsed_cols = {"block_number": snapshot_block(), "snapshot_ms": snapshot_millis()}
    return read_dataset(spark, source, name).withColumns(parsed_cols)


def read_latest_snapshot(
    spark: SparkSession, source: SourceLike, name: str
) -> DataFrame:
    """Read the latest snapshot file of the most recent non-empty date. In a lake, older partitions are not scanned."""
    source, dataset = Source.of(source), find_dataset(name)
    lake = Lake(spark, source)
    days = {
        day
        for location in lake.locations(dataset)
        for day in lake.days(location.folder)
    }
    for candidate_source in [
        source.since(day).until(day) for day in sorted(days, reverse=True)
    ] or [source]:
        df = read_dataset(spark, candidate_source, name)
        latest = (
            df.select("date", "file_name")
            .distinct()
            .orderBy(desc("date"), snapshot_sort_key().desc())
            .first()
        )
        if latest:
            return df.filter(
                (col("date") == latest.date) & (col("file_name") == latest.file_name)
            )
    return empty_dataframe(spark, dataset.schema)


def read_books(
    spark: SparkSession, source: SourceLike, coins: str | Sequence[str] | None = None
) -> DataFrame:
    """Read order books for the given coins (default: all), adding the file stem as ``coin``."""
    if isinstance(coins, str):
        coins = [coins]
    file_names = (
        None
        if coins is None
        else [f"{coin.replace('/', '%2F')}.parquet" for coin in coins]
    )
    return read_dataset(spark, source, "order_books", file_names=file_names).withColumn(
        "coin", book_coin()
    )


def _apply_source_filters(df: DataFrame, source: Source) -> DataFrame:
    """Filter by the source's date range and venues. Token balances have no venue, so they skip the venue filter."""
    if source.first_day:
        df = df.filter(col("date") >= source.first_day)
    if source.last_day:
        df = df.filter(col("date") <= source.last_day)
    if source.dexes is not None and {"dex", "market"} & set(df.columns):
        df = df.filter(venue_column(df, source).isin(list(source.dexes)))
    return df
