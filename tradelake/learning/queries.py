"""Entry points for model training and scoring on a data source."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tradelake.learning import segments
from tradelake.learning.churn import churn_scores
from tradelake.learning.liquidation import liquidation_scores
from tradelake.sources.catalog import SourceLike
from tradelake.sources.reader import read_dataset, read_datasets


def trader_segments(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Cluster perp traders into five behavioural segments that complement the fixed volume tiers."""
    return segments.trader_segments(read_dataset(spark, source, "perp_fills"))


def churn_model(spark: SparkSession, source: SourceLike, cutoff: date) -> DataFrame:
    """Predict which perp traders will churn (have no fills in the two weeks after ``cutoff``)."""
    return churn_scores(read_dataset(spark, source, "perp_fills"), cutoff)


def liquidation_model(
    spark: SparkSession, source: SourceLike, trained_through: date, scored_through: date
) -> DataFrame:
    """Predict which open positions will be liquidated the next day."""
    snapshots_df, fills_df = read_datasets(
        spark, source, "perp_snapshots", "fills"
    ).values()
    return liquidation_scores(snapshots_df, fills_df, trained_through, scored_through)
