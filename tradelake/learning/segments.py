"""Behavioural segmentation of traders using k-means clustering."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    countDistinct,
    count_if,
    lit,
    log,
    log1p,
    stddev_pop,
)

from tradelake.functions.fills import exact_fill_value
from tradelake.functions.utc import utc_day
from tradelake.operators.rows import deduplicate_fills
from tradelake.session import durable_with_totals, run_in_parallel

FEATURES = ("log_volume", "log_trades", "log_days", "taker_ratio")
SEEDS = (1, 2, 3)


def trader_features(fills_df: DataFrame) -> DataFrame:
    """Compute each trader's taker ratio and log-scaled volume, trade count and active days."""
    return (
        deduplicate_fills(fills_df, "price", "size", "crossed", utc_day().alias("day"))
        .groupBy(col("address").alias("trader"))
        .agg(
            log1p(F.abs(F.sum(exact_fill_value()).cast("double"))).alias("log_volume"),
            log(count("*")).alias("log_trades"),
            log(countDistinct("day")).alias("log_days"),
            (count_if("crossed") / count("*")).alias("taker_ratio"),
        )
    )


def trader_segments(fills_df: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each trader's features and ``segment``, numbered from 1 by ascending mean log volume.

    K-means is fitted on standardised features with several seeds in parallel, and the lowest-cost model is used.
    """
    feature_stats = [array(*map(agg_func, FEATURES)) for agg_func in (avg, stddev_pop)]
    traders_df, (means, stddevs) = durable_with_totals(
        trader_features(fills_df), *feature_stats
    )
    # K-means fails if k exceeds the number of distinct feature vectors.
    num_segments = traders_df.select(*FEATURES).distinct().limit(num_segments).count()
    if num_segments < 2:
        return traders_df.withColumn("segment", lit(1).cast("long"))
    scaled_features = array(*map(_standardise, FEATURES, means, stddevs))
    features_df = traders_df.withColumn("features", array_to_vector(scaled_features))

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01).fit(features_df)

    model = min(
        run_in_parallel(fills_df.sparkSession, fit_kmeans, SEEDS),
        key=lambda candidate: candidate.summary.trainingCost,
    )
    clustered_df = model.transform(features_df)
    cluster_volumes = dict(
        clustered_df.groupBy("prediction").agg(avg("log_volume")).collect()
    )
    segment = array_position(
        lit(sorted(cluster_volumes, key=cluster_volumes.get)), col("prediction")
    )
    return clustered_df.select(*traders_df.columns, segment.alias("segment"))


def _standardise(feature: str, mean: float, deviation: float) -> Column:
    return (col(feature) - mean) / deviation if deviation > 1e-12 else lit(0.0)
