"""Next-day liquidation prediction for open positions."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, greatest, least, lit, log, log1p

from tradelake.functions.margin import liquidation_distance
from tradelake.functions.utc import utc_day
from tradelake.learning.logistic import fit_logistic_regression
from tradelake.models.staging import stage_positions
from tradelake.session import checkpoint

POSITION_KEY = ["snapshot_date", "trader", "market"]


def liquidation_scores(
    snapshots_df: DataFrame,
    fills_df: DataFrame,
    trained_through: date,
    scored_through: date,
) -> DataFrame:
    """Return the next-day liquidation probability and actual label for each position after ``trained_through``.

    The model is trained on positions up to and including that date. Features use only the position's own row.
    """
    previous_day = date_sub(utc_day(), 1)
    liquidations_df = (
        fills_df.filter("is_liquidation")
        .select(previous_day, "address", "coin")
        .toDF(*POSITION_KEY)
        .distinct()
    )
    features = _build_features()
    labelled_df = checkpoint(
        stage_positions(snapshots_df.filter(col("date") <= scored_through))
        .join(liquidations_df.withColumn("hit", lit(True)), POSITION_KEY, "left")
        .select(
            *POSITION_KEY,
            col("hit").isNotNull().alias("liquidated"),
            *(feature.cast("double").alias(name) for name, feature in features.items()),
        )
    )
    is_training = col("snapshot_date") <= trained_through
    probability = fit_logistic_regression(
        labelled_df.filter(is_training),
        {name: col(name) for name in features},
        "liquidated",
    )
    return labelled_df.filter(~is_training).select(
        *POSITION_KEY, "liquidated", probability.alias("probability")
    )


def _build_features() -> dict[str, Column]:
    # Positions with a null liquidation price get the maximum distance of 1.0.
    distance = greatest(least(liquidation_distance(), lit(1.0)), lit(0.0))
    return {
        "distance": log(distance + 0.01),
        "no_price": liquidation_distance().isNull(),
        "leverage": log1p(F.abs("leverage")),
        "isolated": col("leverage_type") == "isolated",
        "exposure": log1p(F.abs("notional") / greatest("account_value", lit(1.0))),
    }
