"""Top-N, rank, ntile and median operators that avoid sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    floor,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    try_divide,
    when,
)

from tradelake.operators.rows import lookup_join
from tradelake.session import checkpoint


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with a 1-based ``rank``.

    Spark applies the limit before and after the shuffle, so a group of any size shuffles at most ``n``
    rows from each input partition.
    """
    ranked = df.withColumn(
        "rank", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col("rank") <= n).withColumn("rank", col("rank").cast("long"))


def top_n_overall(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the global top ``n`` rows with ``rank`` as the first column. The window only processes those rows."""
    rank = row_number().over(Window.orderBy(*order_by)).cast("long")
    return df.orderBy(*order_by).limit(n).select(rank.alias("rank"), "*")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_col: Column
) -> DataFrame:
    """Return one row per key, the one with the highest ``version_col``. Nulls are treated as oldest."""
    return top_n_per_group(df, keys, [version_col.desc_nulls_last()], 1).drop("rank")


def with_rank(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's exact 1-based ``rank`` within its group, and the ``group_size``.

    Rows are range-partitioned, which splits large groups evenly, then sorted and numbered within each partition.
    A small table of counts per group and partition provides the offsets that convert those numbers to ranks.
    The numbered rows are checkpointed because Spark resamples the range boundaries on each evaluation.
    """
    sort_key = [*keys, *order_by]
    numbered = checkpoint(
        df.repartitionByRange(*sort_key)
        .sortWithinPartitions(*sort_key)
        .withColumns(
            {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    offset_keys = [*keys, "_range"]
    group_window = Window.partitionBy(*keys)
    rows_before = F.sum("_rows").over(group_window.orderBy("_range")) - col("_rows")
    offsets = (
        numbered.groupBy(*offset_keys)
        .agg(count("*").alias("_rows"), F.min("_row").alias("_first"))
        .select(
            *offset_keys,
            (rows_before - col("_first") + 1).alias("_shift"),
            F.sum("_rows").over(group_window).alias("group_size"),
        )
    )
    # Without keys there is one offset per shuffle partition, so broadcast; otherwise Spark decides by runtime size.
    joined = lookup_join(numbered, offsets if keys else broadcast(offsets), offset_keys)
    return joined.select(
        *df.columns, (col("_row") + col("_shift")).alias("rank"), "group_size"
    )


def with_ntile(
    df: DataFrame, order_by: Sequence[Column | str], num_tiles: int, output_col: str
) -> DataFrame:
    """Add ``output_col``, equivalent to SQL's ``ntile(num_tiles)`` over all rows but computed in parallel."""
    rows_before = col("rank") - 1
    base_size = floor(col("group_size") / num_tiles)
    num_large_tiles = col("group_size") % num_tiles
    tile_index = when(
        rows_before < num_large_tiles * (base_size + 1),
        floor(rows_before / (base_size + 1)),
    ).otherwise(floor(try_divide(rows_before - num_large_tiles, base_size)))
    return with_rank(df, [], order_by).select(
        *df.columns, (tile_index + 1).alias(output_col)
    )


def with_median(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    output_col: str,
) -> DataFrame:
    """Add each group's exact median to a histogram that has one row per group and distinct value."""
    window = Window.partitionBy(*keys)
    cumulative = histogram.withColumns(
        {
            "_through": F.sum(count_col).over(window.orderBy(value_col)),
            "_half": F.sum(count_col).over(window) / 2,
        }
    )
    is_median_bin = col("_half").between(
        col("_through") - col(count_col), col("_through")
    )
    median = avg(when(is_median_bin, col(value_col))).over(window)
    return cumulative.select(*histogram.columns, median.alias(output_col))
