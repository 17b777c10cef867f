"""Intermediate tables in shared storage. They survive executor loss, and their size determines the join strategy."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, broadcast, coalesce, lit, octet_length
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tradelake.session import get_scratch_dir
from tradelake.sources.files import Folder

BROADCAST_BYTES = 16 << 20
# Tables up to this size are coalesced to one partition, so they can be aggregated without a shuffle.
ONE_TASK_BYTES = 2 << 20

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class MaterializedFrame:
    """A DataFrame read back from shared storage, with its row count and estimated in-memory size in bytes."""

    rows: DataFrame
    count: int
    size: int

    @property
    def join_side(self) -> DataFrame:
        """The DataFrame, with a broadcast hint if it is small. Larger ones are shuffled, and Spark handles skew."""
        return broadcast(self.rows) if self.size <= BROADCAST_BYTES else self.rows


def materialize(df: DataFrame, temp_dir: str | None = None) -> MaterializedFrame:
    """Write ``df`` to a ``workspace`` and read it back. The default directory lasts until the application ends."""
    spark = df.sparkSession
    path = f"{temp_dir or get_scratch_dir(spark)}/{uuid.uuid4().hex}"
    observation = Observation()
    row_size = sum(
        _estimate_bytes(df[field.name], field.dataType) for field in df.schema
    )
    observed = df.observe(
        observation, F.count("*").alias("count"), F.sum(row_size).alias("size")
    )
    with _shuffle_cleanup_enabled(spark):
        # Most columns are hashes, which do not benefit from dictionary encoding.
        observed.write.option("parquet.enable.dictionary", "false").parquet(
            path, compression="zstd"
        )
    row_count, size_bytes = (
        observation.get.get(metric) or 0 for metric in ("count", "size")
    )
    stored = spark.read.schema(df.schema).parquet(path)
    return MaterializedFrame(
        stored.coalesce(1) if size_bytes <= ONE_TASK_BYTES else stored,
        row_count,
        size_bytes,
    )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary directory in shared storage. Its tables must not be read after the ``with`` block."""
    scratch = Folder(spark, get_scratch_dir(spark))
    with scratch.staging() as name:
        yield scratch.url(name)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as soon as a write finishes, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def _estimate_bytes(column: Column, data_type: DataType) -> Column:
    slot_size = lit(8).cast("long")
    if isinstance(data_type, StringType | BinaryType):
        return coalesce(slot_size + octet_length(column), slot_size)
    if isinstance(data_type, ArrayType):
        return coalesce(
            aggregate(
                column,
                slot_size,
                lambda acc, x: acc + _estimate_bytes(x, data_type.elementType),
            ),
            slot_size,
        )
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_bytes(column[field.name], field.dataType)
                for field in data_type
            ),
            slot_size,
        )
    return slot_size
