"""Utilities for running streaming jobs over fill files.

Fills can be duplicated or arrive arbitrarily late, so no watermark could safely evict state from Spark's
state store. Jobs persist state in date-partitioned tables instead, and each batch touches only its own dates.
A job's root directory contains the stream's ``checkpoint``, the output ``table`` and the ``seen`` fills table.
"""

from collections.abc import Callable, Iterable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tradelake.functions.utc import utc_day
from tradelake.operators.rows import FILL_KEY, empty_dataframe, deduplicate_by_key
from tradelake.sources import schemas
from tradelake.sources.files import Folder
from tradelake.sources.table import Table

# By default, Spark skips new files whose modification time is over a week older than the latest file's.
_ANY_FILE_AGE = "36500d"
# Seen-fills partitions with more writes than this are compacted after all available batches are processed.
MAX_WRITES_PER_DAY = 8


class PendingFills(NamedTuple):
    """The ``fills`` not yet applied to a table, their UTC ``days``, and the table of all fills ``seen`` so far."""

    fills: DataFrame
    days: list[date]
    seen: Table


class TableUpdate(NamedTuple):
    """New ``rows`` for a table, and either the ``partitions`` or the ``files`` they replace."""

    rows: DataFrame
    partitions: Iterable = ()
    files: Sequence[str] = ()


def read_fills_stream(
    spark: SparkSession, landing: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read fill files from a directory or its daily subdirectories as a streaming DataFrame."""
    schema = schemas.resolve_read_schema(
        schemas.FILLS_SCHEMA, [Folder(spark, landing).parquet_columns()]
    )
    reader = spark.readStream.schema(schema).option("maxFileAge", _ANY_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing).select(*schema.names)


def process_available_batches(
    stream: DataFrame,
    root: str,
    table: Table,
    process_batch: Callable[[DataFrame], None],
) -> None:
    """Update ``table`` by calling ``process_batch`` on each available micro-batch, then stop.

    The next call resumes from the checkpoint. A failed batch is replayed, so ``process_batch`` must be idempotent.
    """
    query = (
        stream.writeStream.foreachBatch(lambda batch, _: process_batch(batch))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not table.exists():
        process_batch(empty_dataframe(stream.sparkSession, stream.schema))


def fold_fills_exactly_once(
    fills: DataFrame,
    root: str,
    partition_by: str | None,
    build_update: Callable[[Table, PendingFills], TableUpdate],
    after_batch: Callable[[Table], None] | None = None,
) -> Table:
    """Incrementally update a table from a stream using ``build_update``, applying each fill exactly once.

    Each batch is deduplicated against the ``seen`` table and appended to it. Duplicates share a timestamp,
    so only the batch's date partitions are scanned. Each output commit records the processed ``seen``
    version, and a restart resumes from that version. ``after_batch`` must be idempotent.
    """
    seen = Table(fills.sparkSession, f"{root}/seen", "trade_date")
    table = Table(fills.sparkSession, f"{root}/table", partition_by)
    dated_fills = fills.withColumn("trade_date", utc_day())

    def process_batch(batch: DataFrame) -> None:
        new_fills = deduplicate_by_key(batch, FILL_KEY)
        if not seen.is_empty():
            new_fills = new_fills.join(
                seen.read(seen.partitions_of(batch)), list(FILL_KEY), "left_anti"
            )
        seen.append(new_fills)
        processed_version = _get_last_processed_version(table, seen)
        days = [
            date.fromisoformat(day) for day in seen.partitions(since=processed_version)
        ]
        update = build_update(
            table, PendingFills(seen.read(since=processed_version), days, seen)
        )
        commit_metadata = {"seen_version": seen.version().number}
        if update.files:
            table.replace_files(update.rows, update.files, commit_metadata)
        else:
            table.replace_partitions(update.rows, update.partitions, commit_metadata)
        if after_batch:
            after_batch(table)

    process_available_batches(dated_fills, root, table, process_batch)
    _compact_seen_fills(seen, table)
    return table


def _get_last_processed_version(table: Table, seen: Table) -> int:
    """Return the latest version of ``seen`` whose fills have all been applied to ``table``."""
    return max(
        table.version().notes.get("seen_version", 0),
        seen.version().notes.get("compacted_in", 0),
    )


def _compact_seen_fills(seen: Table, table: Table) -> None:
    fragmented_days = seen.fragmented_partitions(MAX_WRITES_PER_DAY)
    latest_version = seen.version().number
    if fragmented_days and _get_last_processed_version(table, seen) == latest_version:
        seen.replace_partitions(
            seen.read(fragmented_days),
            fragmented_days,
            {"compacted_in": latest_version + 1},
        )
