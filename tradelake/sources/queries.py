"""Jobs that publish to a lake or report on its contents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, countDistinct, lit

from tradelake.functions.fills import fill_value
from tradelake.functions.money import exact_sum
from tradelake.functions.names import book_market
from tradelake.operators.rows import empty_dataframe, union_by_name
from tradelake.session import run_in_parallel, new_checkpoint_path
from tradelake.sources import inventory
from tradelake.sources.catalog import (
    DATASETS,
    PRIMARY_DATASETS,
    SNAPSHOT_DATASETS,
    Source,
    SourceLike,
)
from tradelake.sources.mirror import KEPT, get_ledger_table, mirror, get_runs_table
from tradelake.sources.publish import publish_fills, read_published_fills
from tradelake.sources.reader import read_books, read_dataset, read_snapshots
from tradelake.sources.remote import connect_bucket
from tradelake.sources.schemas import FILLS_SCHEMA
from tradelake.sources.table import Table, with_chunk_ids, materialize


def split_fill_subsets(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Publish raw fills as subsets of the lake at ``target`` and return the row count and volume per partition."""
    target = target or new_checkpoint_path(spark, "lake")
    fills = read_dataset(spark, source, "fills")
    publish_fills(fills, target)
    return (
        read_published_fills(spark, target, fills.schema)
        .groupBy("folder", "date")
        .agg(count("*").alias("row_count"), F.sum(fill_value()).alias("volume_usd"))
    )


def mirror_bucket(spark: SparkSession, url: str, region: str, target: str) -> int:
    """Mirror a lake directly from a requester-pays bucket and return the number of files copied."""
    return mirror(spark, connect_bucket(spark, url, region), target)


def import_lake(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Import fills and order books into ``target`` with consistent market names and return a per-market summary."""
    target = target or new_checkpoint_path(spark, "import")
    book_market_col = book_market(Source.of(source).native_dex)

    def import_dataset(dataset: tuple[str, Column]) -> DataFrame:
        name, market_col = dataset
        df = read_dataset(spark, source, name).withColumn("market", market_col)
        return materialize(with_chunk_ids(df), f"{target}/{name}", "date")

    return inventory.market_inventory(
        *run_in_parallel(
            spark,
            import_dataset,
            [("fills", col("coin")), ("order_books", book_market_col)],
        )
    )


def fill_inventory(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Summarize perp fills, traders and fees per venue and date partition."""
    return inventory.fills_by_day(read_dataset(spark, source, "perp_fills"))


def snapshot_inventory(spark: SparkSession, source: SourceLike) -> DataFrame:
    """List every snapshot file with the block number and timestamp parsed from its name."""

    def list_snapshot_files(name: str) -> DataFrame:
        return inventory.snapshot_files(read_snapshots(spark, source, name)).select(
            lit(name).alias("dataset"), "*"
        )

    return union_by_name(run_in_parallel(spark, list_snapshot_files, SNAPSHOT_DATASETS))


def book_inventory(spark: SparkSession, source: SourceLike) -> DataFrame:
    """List every market with order book data and the time range covered."""
    return inventory.book_files(read_books(spark, source), Source.of(source).native_dex)


def mirror_inventory(
    spark: SparkSession, source: str, datasets: Sequence[str] = PRIMARY_DATASETS
) -> DataFrame:
    """Count a mirror's rows and distinct file names per dataset and date, with the run that first copied them."""

    def count_by_date(name: str) -> DataFrame:
        df = read_dataset(spark, source, name)
        file_count = (
            countDistinct("file_name")
            if "file_name" in df.columns
            else lit(None).cast("long")
        )
        return df.groupBy(lit(name).alias("dataset"), "date").agg(
            count("*").alias("row_count"), file_count.alias("file_names")
        )

    ledger_df = get_ledger_table(spark, Source.of(source).root).read()
    first_runs = ledger_df.groupBy("dataset", "date").agg(
        F.min("run").alias("copied_in_run")
    )
    return union_by_name(run_in_parallel(spark, count_by_date, datasets)).join(
        first_runs, ["dataset", "date"], "left"
    )


def mirror_changes(
    spark: SparkSession, source: str, run: int | None = None
) -> DataFrame:
    """Summarize a mirror's raw fills per venue and date, with the action taken by ``run`` (default: the latest)."""
    root = Source.of(source).root
    folder = DATASETS["fills"].global_folder
    run_filter = (
        col("run") == (run or get_runs_table(spark, root).version().number)
    ) & (col("folder") == folder)
    ledger_entries = get_ledger_table(spark, root).read().filter(run_filter)
    actions = ledger_entries.groupBy("date", "source_file").agg(
        F.max("action").alias("action")
    )
    fills_table = Table(spark, f"{root}/{folder}")
    empty_df = empty_dataframe(spark, FILLS_SCHEMA).withColumn("source_file", lit(""))
    file_stats = inventory.fills_by_file(
        fills_table.read() if fills_table.exists() else empty_df
    )
    return (
        file_stats.join(actions, ["date", "source_file"], "left")
        .groupBy("dex", "date")
        .agg(
            *(F.sum(name).alias(name) for name in ("row_count", "volume_usd")),
            exact_sum("fees").alias("fees"),
            coalesce(F.max("action"), lit(KEPT)).alias("action"),
        )
    )
