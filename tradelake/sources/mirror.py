"""Incrementally sync a private mirror of a lake, fetching each file version only once to limit transfer costs.

The mirror follows the source layout, storing each directory as a date-partitioned table that tasks write to
directly. Spark splits large files across tasks, so file names differ from the source. The original name is
preserved in the ``file_name`` column, which readers check first.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    map_from_arrays,
    regexp_replace,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from tradelake.operators.merge import SchemaDiff
from tradelake.operators.ranking import latest_per_key
from tradelake.operators.rows import empty_dataframe, union_by_name
from tradelake.session import durable_with_totals, run_in_parallel
from tradelake.sources.catalog import DATASETS, Source, SourceLike
from tradelake.sources.files import load_paths
from tradelake.sources.lake import Lake, partition_columns_from_path, decode_path
from tradelake.sources.table import Table, with_chunk_ids

ADDED = "added"
REPLACED = "replaced"
REMOVED = "removed"
KEPT = "kept"
BYTES_PER_COMMIT = 256 << 30

_FILE_KEY = ["dataset", "folder", "date", "source_file"]
_LISTING_SCHEMA = "dataset string, folder string, date date, source_file string, length long, modified long, path string"


def get_ledger_table(spark: SparkSession, target: str) -> Table:
    """Return the mirror's ledger: the ``run`` and ``action`` of each source file added, replaced or removed."""
    return Table(spark, f"{target}/_mirror/ledger")


def get_runs_table(spark: SparkSession, target: str) -> Table:
    """Return the run history: file counts per completed ``run``, folder and ``action``, including unchanged files."""
    return Table(spark, f"{target}/_mirror/runs")


def mirror(
    spark: SparkSession,
    source: SourceLike,
    target: str,
    datasets: Sequence[str] = tuple(DATASETS),
    packed_datasets: Sequence[str] = ("order_books",),
    bytes_per_commit: int = BYTES_PER_COMMIT,
) -> int:
    """Copy files that are new or whose size or modification time changed, and return the number copied.

    Rows from a modified file are replaced. Rows from a deleted file are removed if its date partition still
    exists in the source; partitions dropped entirely from the source are retained. Pass a ``Source`` to limit
    the run to specific dates and venues. The small files of ``packed_datasets`` are compacted with a shuffle.

    Partitions are committed in batches of about ``bytes_per_commit``. After an interruption, the next run
    does not reread committed partitions, and retrying the incomplete batch is idempotent.
    """
    ledger = get_ledger_table(spark, target)
    runs_table = get_runs_table(spark, target)
    run_id = lit(runs_table.version().number + 1).cast("long").alias("run")
    source_files = _list_files(Lake(spark, Source.of(source)), datasets)
    plan, (copied_count,) = durable_with_totals(
        _plan_changes(source_files, ledger),
        count_if(col("action").isin(ADDED, REPLACED)),
    )
    changes = plan.filter(col("action") != KEPT)

    def append_to_ledger(applied_df: DataFrame) -> None:
        ledger.append(
            applied_df.drop("path").select(
                "*", run_id, lit(ledger.version().number + 1).alias("commit")
            )
        )

    for start_date, end_date in _commit_date_ranges(changes, bytes_per_commit):
        batch_df = changes.filter(col("date").between(start_date, end_date))
        _apply_changes(batch_df, target, packed_datasets)
        append_to_ledger(batch_df)
    if not ledger.exists():
        append_to_ledger(changes)
    runs_table.append(
        plan.groupBy(run_id, "dataset", "folder", "action").agg(
            count("*").alias("files")
        )
    )
    return copied_count or 0


def _list_files(lake: Lake, datasets: Sequence[str]) -> DataFrame:
    """List the datasets' files on the executors without reading their contents."""
    folders = lake.folders(datasets)
    partition_paths = lake.day_folders(*folders)
    if not partition_paths:
        return empty_dataframe(lake.spark, StructType.fromDDL(_LISTING_SCHEMA))
    files_df = load_paths(
        lake.spark, partition_paths, "binaryFile", recursiveFileLookup=True
    )
    partition_cols = partition_columns_from_path()
    metadata_cols = {
        "dataset": map_from_arrays(lit(list(folders)), lit(list(folders.values())))[
            partition_cols["folder"]
        ],
        "source_file": decode_path(col("_metadata.file_name")),
        "modified": unix_micros("modificationTime"),
    }
    return files_df.withColumns(metadata_cols | partition_cols).select(
        *_FILE_KEY, "length", "modified", "path"
    )


def _plan_changes(source_files: DataFrame, ledger: Table) -> DataFrame:
    """Diff the listed partitions against the ledger to get each file's ``action`` and read ``path``, if any.

    The path is the partition directory unless the partition contains unchanged files, so the number of paths
    scales with partitions rather than files.
    """
    file_state = struct("length", "modified")
    partition_window = Window.partitionBy("folder", "date")
    if ledger.is_empty():
        mirrored_files = source_files.limit(0)
    else:
        mirrored_files = latest_per_key(ledger.read(), _FILE_KEY, col("commit")).filter(
            col("action") != REMOVED
        )
    action = (
        when(col("path").isNull(), REMOVED)
        .when(col("held").isNull(), ADDED)
        .when(col("held") != file_state, REPLACED)
        .otherwise(KEPT)
    )
    all_files_changed = count_if(action == KEPT).over(partition_window) == 0
    path = when(all_files_changed, regexp_replace("path", "/[^/]+$", "")).otherwise(
        col("path")
    )
    joined_df = source_files.join(
        mirrored_files.select(*_FILE_KEY, file_state.alias("held")), _FILE_KEY, "full"
    )
    plan = joined_df.withColumns(
        {
            "action": action,
            "day_listed": count("path").over(partition_window) > 0,
            "path": path,
        }
    )
    return plan.filter("day_listed").drop("held", "day_listed")


def _commit_date_ranges(
    changes: DataFrame, bytes_per_commit: int
) -> Iterator[tuple[date, date]]:
    """Yield the inclusive date range of each commit batch of about ``bytes_per_commit``."""
    batch_dates, batch_bytes = [], 0
    for day, day_bytes in sorted(
        changes.groupBy("date").agg(F.sum("length")).collect()
    ):
        batch_dates.append(day)
        batch_bytes += day_bytes or 0
        if batch_bytes >= bytes_per_commit:
            yield batch_dates[0], batch_dates[-1]
            batch_dates, batch_bytes = [], 0
    if batch_dates:
        yield batch_dates[0], batch_dates[-1]


def _apply_changes(
    changes: DataFrame, target: str, packed_datasets: Sequence[str]
) -> None:
    """Apply the changes to all affected directories in parallel."""
    changes_by_folder = defaultdict(list)
    for row in changes.select("dataset", "folder", "date", "path").distinct().collect():
        changes_by_folder[row.dataset, row.folder].append(row)

    def sync_folder(key: tuple[str, str]) -> None:
        dataset, folder = key
        table = Table(
            changes.sparkSession,
            f"{target}/{folder}",
            "date",
            rebalance=dataset in packed_datasets,
        )
        _replace_rows_of_files(
            table, changes_by_folder[key], changes.filter(col("folder") == folder)
        )

    run_in_parallel(changes.sparkSession, sync_folder, changes_by_folder)


def _replace_rows_of_files(
    table: Table, change_rows: Sequence[Row], changed_files: DataFrame
) -> None:
    """Overwrite a table's changed partitions. Rows of unchanged files are read from the mirror, not the source."""
    partitions = {str(row.date) for row in change_rows}
    paths = [row.path for row in change_rows if row.path]
    dfs = [with_chunk_ids(_read_source(table.spark, paths))] if paths else []
    existing_partitions = set(table.partitions())
    if existing_partitions:
        if dfs and SchemaDiff(table.schema(), dfs[0].schema).retyped:
            partitions |= existing_partitions
        dfs.append(
            table.read(partitions).join(
                changed_files, ["date", "source_file"], "left_anti"
            )
        )
    table.replace_partitions(union_by_name(dfs), partitions)
    if partitions & existing_partitions:
        table.reclaim()


def _read_source(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read source partitions or files with schema merging, keeping columns absent from the declared schemas."""
    df = load_paths(spark, paths, mergeSchema=True, recursiveFileLookup=True)
    physical_name = decode_path(col("_metadata.file_name"))
    original_name = (
        coalesce("file_name", physical_name)
        if "file_name" in df.columns
        else physical_name
    )
    return df.withColumns(
        {
            "file_name": original_name,
            "source_file": physical_name,
            "date": partition_columns_from_path()["date"],
        }
    )
