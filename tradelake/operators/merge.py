"""Upserts and schema evolution for DataFrames and stored tables."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import StructType

from tradelake.session import checkpoint
from tradelake.sources.table import Table, get_column_types, get_source_files


class ColumnChanges(NamedTuple):
    """Column differences between a model's schema and that of its stored table."""

    added: list[str]
    removed: list[str]
    retyped: list[str]


def SchemaDiff(stored_schema: StructType, target_schema: StructType) -> ColumnChanges:
    """Compare two schemas by column name and type, ignoring order and nullability."""
    old_types = get_column_types(stored_schema)
    new_types = get_column_types(target_schema)
    return ColumnChanges(
        added=[name for name in new_types if name not in old_types],
        removed=[name for name in old_types if name not in new_types],
        retyped=[
            name
            for name in new_types
            if name in old_types and new_types[name] != old_types[name]
        ],
    )


def align_to_schema(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Select and cast columns to match the target schema. New columns are null and are not backfilled."""
    existing_cols = {name: col(name) for name in df.columns}
    return df.select(
        *(
            existing_cols.get(f.name, lit(None)).cast(f.dataType).alias(f.name)
            for f in target_schema
        )
    )


def upsert(existing: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the batch plus the existing rows whose keys are not in the batch."""
    return batch.unionByName(existing.join(batch, list(keys), "left_anti"))


def near_keys_of(batch: DataFrame, key: str, partition_by: Column | str) -> Column:
    """Build a pushdown predicate that checks whether ``key`` is in the min/max range of any batch partition.

    When ids increase over time, as trade ids do, footer statistics let the scan skip files outside the ranges,
    and a single old id in a batch of new ones only adds its own range.
    """
    key_ranges = batch.groupBy(partition_by).agg(F.min(key), F.max(key)).collect()
    return _balanced_or(
        [col(key).between(min_key, max_key) for _, min_key, max_key in key_ranges]
    )


def merge_into(table: Table, batch: DataFrame, keys: Sequence[str]) -> None:
    """Upsert a batch into a partitioned table, first evolving the table to the batch's schema.

    The batch is computed once and written directly to the table directory, and only its keys are read back.
    Only files that contain a matching key are rewritten, so a row may move to another partition, and inserts
    cost little more than an append. The merge is idempotent.
    """
    if table.is_empty():
        table.replace(batch)
        return
    if any(SchemaDiff(table.schema(), batch.schema)):
        # Materialize the batch first so that a failing batch cannot drop columns from the table.
        batch = checkpoint(batch)
        table.replace(align_to_schema(table.read(), batch.schema))

    # Partitions after the latest stored one share a single key range, which is computed during the write.
    key = col(keys[0])
    latest_partition = max(table.partitions(), default=None)
    is_newer = coalesce(col(table.partition_by) > lit(latest_partition), lit(False))
    draft = table.draft(batch, F.min(when(is_newer, key)), F.max(when(is_newer, key)))
    in_range = key.between(*draft.totals) | near_keys_of(
        draft.rows.filter(~is_newer), keys[0], table.partition_by
    )
    matched_files = get_source_files(
        table.read_with_files()
        .filter(in_range)
        .join(draft.rows, list(keys), "left_semi")
    )

    # The batch is already written, so only the unmatched rows in the matched files need rewriting.
    existing = table.read_files(matched_files).withColumn("_rewrite", lit(True))
    merged = upsert(existing, draft.rows.withColumn("_rewrite", lit(False)), keys)
    table.replace_files(
        merged.filter("_rewrite").drop("_rewrite"), matched_files, draft=draft
    )


def _balanced_or(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR as a balanced tree, which stays shallow even for years of daily partitions."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else lit(False)
    middle = len(conditions) // 2
    return _balanced_or(conditions[:middle]) | _balanced_or(conditions[middle:])
