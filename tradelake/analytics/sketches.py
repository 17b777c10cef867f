"""Approximate aggregations using mergeable, bounded-size sketches, for when exact results are too expensive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    size,
    xxhash64,
)

from tradelake.functions.fills import exact_fill_value, fill_value
from tradelake.functions.utc import explode_periods, utc_day
from tradelake.operators.rows import deduplicate_fills
from tradelake.session import checkpoint

# 2^14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
SKETCH_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
PERCENTILES = (25, 50, 75, 90, 99)


def daily_trader_sketches(fills: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of traders per day and market."""
    sketch = hll_sketch_agg(xxhash64("address"), SKETCH_PRECISION)
    return fills.groupBy(utc_day().alias("trade_date"), "coin").agg(
        sketch.alias("sketch")
    )


def unique_traders(
    sketches: DataFrame, grains: Sequence[str] = ("day", "week", "month")
) -> DataFrame:
    """Estimate distinct traders per period and market from daily sketches. A null ``coin`` means all markets."""
    period_cols = ["grain", "period"]
    return (
        sketches.select("*", explode_periods(col("trade_date"), grains))
        .groupingSets([[*period_cols, "coin"], period_cols], *period_cols, "coin")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("unique_traders"))
    )


def trade_size_quantiles(
    fills: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of USD trade value per market. A null ``coin`` means all markets."""
    estimates = percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    percentile_map = map_from_arrays(
        lit(list(percentiles)).cast("array<bigint>"), "estimates"
    )
    return (
        deduplicate_fills(fills.filter("crossed"), "coin", fill_value().alias("value"))
        .rollup("coin")
        .agg(count("*").alias("trades"), estimates.alias("estimates"))
        .select(
            "coin", "trades", explode(percentile_map).alias("percentile", "value_usd")
        )
        .select("coin", "percentile", "trades", "value_usd")
    )


def volume_percentiles(fills: DataFrame) -> DataFrame:
    """Estimate each trader's volume percentile to within one point, using 99 approximate cutoffs to avoid a sort."""
    volumes = checkpoint(
        deduplicate_fills(fills, "price", "size")
        .groupBy(col("address").alias("trader"))
        .agg(F.sum(exact_fill_value()).cast("double").alias("lifetime_volume_usd"))
    )
    volume = col("lifetime_volume_usd")
    cutoffs = volumes.select(
        percentile_approx(volume, [p / 100 for p in range(1, 100)], QUANTILE_ACCURACY)
    )
    num_cutoffs_below = size(F.filter("cuts", lambda cutoff: cutoff < volume))
    return volumes.withColumn("cuts", cutoffs.scalar()).select(
        *volumes.columns,
        (num_cutoffs_below + 1).cast("long").alias("volume_percentile"),
    )
