"""Weekly trader cohorts and their retention. A trader's cohort is their first active week in the input data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, broadcast, col, collect_set, count, explode

from tradelake.functions.utc import week_start, utc_day, weeks_between


def trader_cohorts(staged: DataFrame) -> DataFrame:
    """Return each trader's first trade date and timestamp, with the Monday of that week as ``cohort_week``."""
    first_trade_date = utc_day(F.min("timestamp"))
    return staged.groupBy("trader").agg(
        first_trade_date.alias("first_trade_date"),
        week_start(first_trade_date).alias("cohort_week"),
        F.min("timestamp").alias("first_trade_at"),
    )


def cohort_sizes(cohorts: DataFrame) -> DataFrame:
    """Count the traders in each weekly cohort."""
    return cohorts.groupBy("cohort_week").agg(count("*").alias("cohort_size"))


def active_weeks(activity: DataFrame) -> DataFrame:
    """Return each trader's distinct active weeks from any DataFrame with ``trader`` and ``trade_date``."""
    return activity.select(
        "trader", week_start("trade_date").alias("active_week")
    ).distinct()


def cohort_retention(activity: DataFrame) -> DataFrame:
    """Compute each cohort's weekly retention rate, omitting weeks with no active traders.

    ``activity`` is any DataFrame with ``trader`` and ``trade_date``. A trader's set of active weeks is bounded
    by the date range and its minimum is the cohort week, so this needs one shuffle by trader and no joins.
    """
    trader_weeks = activity.groupBy("trader").agg(
        collect_set(week_start("trade_date")).alias("weeks")
    )
    retained_counts = (
        trader_weeks.select(
            array_min("weeks").alias("cohort_week"),
            explode("weeks").alias("active_week"),
        )
        .groupBy("cohort_week", "active_week")
        .agg(count("*").alias("retained_traders"))
    )
    # Every trader is active in their first week, so a cohort's maximum weekly count equals its size.
    cohort_size = F.max("retained_traders").over(Window.partitionBy("cohort_week"))
    return retained_counts.select(
        "cohort_week",
        "active_week",
        weeks_between("cohort_week", "active_week").alias("weeks_since_first_trade"),
        "retained_traders",
        cohort_size.alias("cohort_size"),
        (col("retained_traders") / cohort_size).alias("retention_rate"),
    )


def with_cohort(df: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Add ``cohort_week`` and ``first_trade_date`` by joining on trader; traders not in ``cohorts`` are dropped."""
    return df.join(
        cohorts.select("trader", "cohort_week", "first_trade_date"), "trader"
    )


def cohort_activity(weekly: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Join weekly trader activity to cohorts, keeping rows with ``active_week`` on or after the cohort week."""
    return with_cohort(weekly, cohorts).filter(col("active_week") >= col("cohort_week"))


def with_cohort_size(df: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Add ``cohort_size`` by cohort week. The sizes are broadcast because there is only one row per week."""
    return df.join(broadcast(cohort_sizes(cohorts)), "cohort_week")


def cohort_value(daily: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Compute each cohort's weekly volume and fees, and its cumulative fees per trader."""
    sum_exprs = [F.sum(name).alias(name) for name in ("volume_usd", "fees_paid")]
    weekly = daily.groupBy("trader", week_start("trade_date").alias("active_week")).agg(
        *sum_exprs
    )
    cohort_totals = (
        cohort_activity(weekly, cohorts)
        .groupBy("cohort_week", "active_week")
        .agg(count("*").alias("active_traders"), *sum_exprs)
    )
    cumulative_fees = F.sum("fees_paid").over(
        Window.partitionBy("cohort_week").orderBy("active_week")
    )
    return with_cohort_size(cohort_totals, cohorts).withColumn(
        "lifetime_fees_per_trader", cumulative_fees.cast("double") / col("cohort_size")
    )
