"""Open interest from staged positions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from tradelake.operators.ranking import with_median


def open_interest(positions: DataFrame) -> DataFrame:
    """Compute open interest and leverage per day and market. Open interest is null for a side with no positions.

    Positions are pre-aggregated by leverage, which has low cardinality. The exact median is computed from
    that histogram, which avoids shuffling all positions of the largest market into one partition.
    """
    keys = ["snapshot_date", "market"]
    exposure = F.abs("notional")
    by_leverage = positions.groupBy(*keys, "leverage").agg(
        count("*").alias("positions"),
        F.sum(exposure).alias("gross"),
        F.sum(when(col("size") > 0, exposure)).alias("long"),
        F.sum(when(col("size") < 0, exposure)).alias("short"),
        count_if(col("leverage_type") == "isolated").alias("isolated"),
        count_if(col("leverage_type") == "cross").alias("cross"),
    )
    position_count = F.sum("positions")
    return (
        with_median(by_leverage, keys, "leverage", "positions", "median")
        .groupBy(*keys)
        .agg(
            position_count.alias("open_positions"),
            # Staging deduplicates to one position per trader, day and market, so the counts are equal.
            position_count.alias("traders"),
            F.sum("gross").alias("gross_oi_usd"),
            F.sum("long").alias("long_oi_usd"),
            F.sum("short").alias("short_oi_usd"),
            (F.sum(col("leverage") * col("positions")) / position_count).alias(
                "avg_leverage"
            ),
            F.max("median").alias("median_leverage"),
            F.max("leverage").alias("max_leverage"),
            F.sum("isolated").alias("isolated_positions"),
            F.sum("cross").alias("cross_positions"),
        )
    )
