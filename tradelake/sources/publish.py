"""Write DataFrames to the partitioned folders of a data lake."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, replace, when
from pyspark.sql.types import StructType

from tradelake.functions.fills import get_subset_filters
from tradelake.operators.rows import empty_dataframe
from tradelake.session import run_in_parallel
from tradelake.sources.catalog import DATASETS, FILL_DATASETS, Source
from tradelake.sources.files import Folder, load_paths
from tradelake.sources.lake import Lake, partition_columns_from_path
from tradelake.sources.table import with_chunk_ids

PARTITION_COLUMNS = ["folder", "date"]
# These object stores implement a rename as a full copy.
OBJECT_STORES = ("s3", "s3a", "gs", "wasb", "wasbs")
# Fan-out used to size tasks: a fill is written to the raw folder, its 'all' subset, and sometimes a narrower subset.
FOLDERS_PER_FILL = 3
# Spark's default. With fewer partitions, a scan's chunks often share a shuffle block, which Spark cannot split.
MIN_SHUFFLE_PARTITIONS = 200

_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def read_partitions(
    spark: SparkSession, partition_paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read the given date partitions in a single scan, deriving ``folder`` and ``date`` from the file paths."""
    if not partition_paths:
        return empty_dataframe(spark, schema).withColumn("folder", lit(""))
    return load_paths(
        spark, partition_paths, schema=schema, recursiveFileLookup=True
    ).withColumns(partition_columns_from_path())


def publish(
    df: DataFrame,
    root: str,
    existing_partitions: Sequence[str] = (),
    rebalance: bool = True,
) -> None:
    """Append rows to the lake at ``root`` under ``<folder>/date=<date>``, based on their partition columns.

    A single Spark job writes all folders to a hidden staging directory, and the finished files are then moved
    into place. On object stores, Spark tasks copy them instead to avoid a single-process bottleneck. Rows
    already in ``existing_partitions`` are skipped, so an interrupted call is safe to retry. ``rebalance`` is
    unnecessary if the input is already partitioned by date.
    """
    spark = df.sparkSession
    if existing_partitions:
        df = df.exceptAll(read_partitions(spark, existing_partitions, df.schema))
    if rebalance:
        df = df.hint("rebalance", *PARTITION_COLUMNS)
    lake = Folder(spark, root)
    with lake.staging() as staging_dir:
        df.write.partitionBy(*PARTITION_COLUMNS).parquet(
            lake.url(f"{staging_dir}/rows")
        )

        def publish_partition(partition: str) -> None:
            staged_path = f"{staging_dir}/rows/{partition}"
            target_path = unquote(partition.removeprefix("folder="))
            if urlsplit(lake.qualified_root()).scheme in OBJECT_STORES:
                staged_df = load_paths(
                    spark, [lake.url(staged_path)], schema=df.drop("folder").schema
                )
                staged_df.write.partitionBy("date").parquet(
                    lake.url(target_path), mode="append"
                )
            else:
                _merge_folder(lake, staged_path, target_path)

        run_in_parallel(spark, publish_partition, lake.names(f"{staging_dir}/rows"))


def route_fills(fills: DataFrame) -> DataFrame:
    """Explode each fill into one row per destination ``folder`` in the lake."""
    folders = [lit(DATASETS["fills"].global_folder)]
    for dataset in (DATASETS["spot_fills"], DATASETS["perp_fills"]):
        for subset, condition in get_subset_filters(dataset.asset_class).items():
            folders.append(
                when(
                    condition,
                    _folder_name(dataset.dex_folder or dataset.global_folder, subset),
                )
            )
    return fills.withColumn("folder", explode(array(*folders))).dropna(subset="folder")


def read_published_fills(
    spark: SparkSession, root: str, schema: StructType
) -> DataFrame:
    """Read all fill partitions in a lake, including the ``folder`` column."""
    return read_partitions(spark, _list_fill_partitions(spark, root), schema)


def publish_fills(fills: DataFrame, root: str) -> None:
    """Write raw fills, including duplicates, to the lake's overlapping subsets by venue and date.

    Only dates present in both ``fills`` and the lake are read back, to skip rows that are already published.
    If no dates overlap, each fill is shuffled once and then fanned out to its folders by the write task.
    The fills must come directly from a file scan, as required by ``with_chunk_ids``.
    """
    spark = fills.sparkSession
    existing_partitions = _list_fill_partitions(spark, root)
    input_partitions = (
        {f"date={day}" for (day,) in fills.select("date").distinct().collect()}
        if existing_partitions
        else set()
    )
    overlapping_partitions = [
        path
        for path in existing_partitions
        if path.rpartition("/")[2] in input_partitions
    ]
    if overlapping_partitions:
        publish(route_fills(fills), root, overlapping_partitions)
        return
    with _reduced_partition_size(spark, FOLDERS_PER_FILL):
        publish(route_fills(_repartition_by_day(fills)), root, rebalance=False)


def _repartition_by_day(fills: DataFrame) -> DataFrame:
    """Repartition fills by date, splitting skewed dates across multiple tasks."""
    chunked_df = with_chunk_ids(fills, FOLDERS_PER_FILL)
    chunk_col = chunked_df.columns[-1]
    num_partitions = max(
        int(fills.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        MIN_SHUFFLE_PARTITIONS,
    )
    return chunked_df.hint("rebalance", num_partitions, "date", chunk_col).drop(
        chunk_col
    )


@contextmanager
def _reduced_partition_size(spark: SparkSession, fan_out: int) -> Iterator[None]:
    """Temporarily divide the advisory partition size by ``fan_out`` so the exploded rows fit in the writer's sort."""
    original_size = spark.conf.get(_ADVISORY_PARTITION_SIZE_KEY)
    size_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        original_size
    )
    spark.conf.set(_ADVISORY_PARTITION_SIZE_KEY, max(size_bytes // fan_out, 1))
    try:
        yield
    finally:
        spark.conf.set(_ADVISORY_PARTITION_SIZE_KEY, original_size)


def _list_fill_partitions(spark: SparkSession, root: str) -> list[str]:
    lake = Lake(spark, Source(root))
    return lake.day_folders(*lake.folders(FILL_DATASETS))


def _folder_name(template: str, subset: str) -> Column:
    return replace(lit(template.replace("{subset}", subset)), lit("{dex}"), col("dex"))


def _merge_folder(lake: Folder, staged_path: str, target_path: str) -> None:
    """Move a staged folder with a single rename, or merge it recursively if the target exists."""
    if not lake.exists(target_path):
        lake.move(staged_path, target_path)
        return
    for name in lake.names(staged_path):
        _merge_folder(lake, f"{staged_path}/{name}", f"{target_path}/{name}")
