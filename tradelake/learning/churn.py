"""Trader churn prediction."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_set,
    datediff,
    exists,
    lit,
    log,
    log1p,
    size,
    transform,
)

from tradelake.functions.utc import is_on_or_before_day, utc_day
from tradelake.learning.logistic import fit_logistic_regression
from tradelake.session import checkpoint

HORIZON_DAYS = 14


def churn_scores(
    fills_df: DataFrame, cutoff: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return the churn probability and actual label for each trader seen on or before ``cutoff``.

    Churn means no fills in the next ``horizon_days`` days. Training uses a cutoff one horizon earlier, so all
    training labels are known by ``cutoff``. Later fills are used only for the ``churned`` output column.
    """
    horizon = timedelta(days=horizon_days)
    filtered_df = fills_df.filter(is_on_or_before_day(cutoff + horizon))
    activity_df = checkpoint(
        filtered_df.groupBy(col("address").alias("trader")).agg(
            collect_set(utc_day()).alias("days")
        )
    )
    probability = fit_logistic_regression(
        _build_examples_at_cutoff(activity_df, cutoff - horizon, horizon_days),
        _build_features(),
        "churned",
    )
    return _build_examples_at_cutoff(activity_df, cutoff, horizon_days).select(
        "trader",
        "active_days",
        "idle_days",
        "churned",
        probability.alias("churn_probability"),
    )


def _build_examples_at_cutoff(
    activity_df: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Build labelled examples for traders seen by ``cutoff``. ``ages`` holds the days since each active date."""
    ages = transform("days", lambda day: datediff(lit(cutoff), day))
    return (
        activity_df.select(
            "trader",
            F.filter(ages, lambda age: age >= 0).alias("ages"),
            (~exists(ages, lambda age: age.between(-horizon_days, -1))).alias(
                "churned"
            ),
        )
        .withColumns(
            {
                "active_days": size("ages").cast("long"),
                "idle_days": array_min("ages").cast("long"),
            }
        )
        .filter(col("active_days") > 0)
    )


def _build_features() -> dict[str, Column]:
    def active_day_ratio(window_days: int) -> Column:
        return size(F.filter("ages", lambda age: age < window_days)) / window_days

    tenure = array_max("ages") + 1
    return {
        "idleness": log1p("idle_days"),
        "activity": log("active_days"),
        "tenure": log(tenure),
        "last_week": active_day_ratio(7),
        "last_two_weeks": active_day_ratio(14),
    }
