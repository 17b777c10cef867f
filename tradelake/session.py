"""SparkSession setup and checkpointing to shared storage, so intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tradelake.sources.files import Folder, load_paths

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
CONCURRENT_JOBS = 8

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # The default INT96 timestamps have no statistics, which prevents row group pruning on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A refresh or streaming query runs more distinct stages than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_scratch_by_application: dict[str, Folder] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which affect performance but not results."""
    builder = SparkSession.builder.appName("tradelake").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tradelake-"))
    return sc.getCheckpointDir()


def new_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/tradelake/{prefix}-{uuid.uuid4().hex}"


def checkpoint(
    rows: DataFrame, path: str | None = None, partition_by: str | None = None
) -> DataFrame:
    """Materialize ``rows`` as Parquet in the checkpoint directory and read it back.

    This truncates the lineage, so a later executor loss cannot trigger recomputation or change the result.
    The checkpoint is retained until the application ends or ``delete_checkpoint`` is called on it.
    If ``path`` is given, it must not exist yet; the data is written there instead and is not cleaned up.
    """
    if path is None:
        scratch_dir = _get_or_create_scratch(rows.sparkSession)
        path = scratch_dir.url(scratch_dir.new_name("rows"))
    rows.write.parquet(path, partitionBy=partition_by)
    checkpoint_df = load_paths(rows.sparkSession, [path], schema=rows.schema)
    return checkpoint_df.select(*rows.columns) if partition_by else checkpoint_df


def durable_with_totals(
    rows: DataFrame,
    *totals: Column,
    path: str | None = None,
    partition_by: str | None = None,
) -> tuple[DataFrame, list]:
    """Checkpoint ``rows`` and return the result with the aggregate metrics observed during the write."""
    observation = Observation()
    metrics = {f"total_{index}": metric for index, metric in enumerate(totals)}
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    checkpoint_df = checkpoint(observed_df, path, partition_by)
    return checkpoint_df, [observation.get.get(name) for name in metrics]


def delete_checkpoint(checkpoint_df: DataFrame) -> None:
    """Delete the scratch files backing a ``checkpoint`` result. The DataFrame must not be read afterwards."""
    scratch_dir = _get_or_create_scratch(checkpoint_df.sparkSession)
    for dir_name in {file.split("/")[-2] for file in checkpoint_df.inputFiles()}:
        scratch_dir.free(dir_name)


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent actions concurrently so straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def get_scratch_dir(spark: SparkSession) -> str:
    """Return this application's scratch path under the checkpoint directory. It is deleted on exit."""
    return _get_or_create_scratch(spark).root


def _get_or_create_scratch(spark: SparkSession) -> Folder:
    app_id = spark.sparkContext.applicationId
    if app_id not in _scratch_by_application:
        root = Folder(spark, f"{get_checkpoint_dir(spark)}/tradelake").scratch()
        _scratch_by_application.setdefault(app_id, Folder(spark, root))
    return _scratch_by_application[app_id]
