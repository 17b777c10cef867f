"""Closing reports for the period ending 3 May 2026.

Other reports run through today or take their dates as parameters. These use fixed dates so the results
are reproducible.
"""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tradelake.defaults import LOOKBACK_DAYS
from tradelake.learning import queries as learning
from tradelake.markets import queries as markets
from tradelake.metrics import queries as metrics
from tradelake.metrics.view import TimeRange
from tradelake.plans import queries as plans
from tradelake.quality import queries as quality
from tradelake.sources.catalog import SourceLike

CLOSING_DAY = date(2026, 5, 3)
PERIOD = TimeRange.ending(CLOSING_DAY, LOOKBACK_DAYS)

# Run dates and times of the scheduled jobs.
RUN_DAYS = (date(2026, 4, 1), date(2026, 4, 19), date(2026, 4, 28), CLOSING_DAY)
FRESHNESS_CLOCKS = (
    datetime(2026, 5, 4, 3, tzinfo=UTC),
    datetime(2026, 5, 5, 3, tzinfo=UTC),
)

# Start and end timestamps of the raw data extracts.
LIQUIDATIONS_EXTRACT = (
    datetime(2026, 3, 15, tzinfo=UTC),
    datetime(2026, 3, 22, tzinfo=UTC),
)
CANDLES_EXTRACT = (datetime(2026, 3, 20, tzinfo=UTC), datetime(2026, 3, 23, tzinfo=UTC))
QUOTES_EXTRACT = (datetime(2026, 4, 5, tzinfo=UTC), datetime(2026, 4, 8, tzinfo=UTC))

# Training and scoring cutoffs for the predictive models.
CHURN_CUTOFF = date(2026, 4, 19)
LIQUIDATION_TRAINED_THROUGH = date(2026, 4, 12)
LIQUIDATION_SCORED_THROUGH = date(2026, 5, 2)


def full_refresh(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Rebuild the warehouse as of the closing date."""
    return plans.full_refresh(spark, source, as_of=CLOSING_DAY)


def daily_refresh(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Replay the last two scheduled warehouse refreshes."""
    return plans.daily_refresh(spark, source, run_days=RUN_DAYS[-2:])


def reclaim_warehouse(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Replay the last three scheduled runs and vacuum superseded data from the warehouse."""
    return plans.vacuum_warehouse(spark, source, run_days=RUN_DAYS[-3:])


def backfill_history(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Report how a full backfill restates the data loaded by the last two scheduled runs."""
    return plans.backfill_history(spark, source, run_days=RUN_DAYS[-2:])


def stage_fills(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Stage fills for an initial load on the closing date."""
    return plans.stage_fills(spark, source, as_of=CLOSING_DAY)


def load_fills_incremental(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the staged fills after all scheduled incremental loads."""
    return plans.load_fills_incremental(spark, source, run_days=RUN_DAYS)


def stage_positions(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Stage positions as of the closing date."""
    return plans.stage_positions(spark, source, as_of=CLOSING_DAY)


def open_interest(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute open interest as of the closing date."""
    return plans.open_interest(spark, source, as_of=CLOSING_DAY)


def quality_report(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Run the warehouse data quality checks as of the closing date."""
    return quality.quality_report(spark, source, as_of=CLOSING_DAY)


def source_freshness(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Check source freshness as of the two mornings after the closing date."""
    return quality.source_freshness(spark, source, FRESHNESS_CLOCKS)


def liquidations_between(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Extract liquidations for the one-week audit window."""
    return markets.liquidations_between(spark, source, *LIQUIDATIONS_EXTRACT)


def candles_between(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Extract candles for the audit window."""
    return markets.candles_between(spark, source, *CANDLES_EXTRACT)


def best_quotes_between(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Extract the best quotes for the audit window."""
    return markets.best_quotes_between(spark, source, *QUOTES_EXTRACT)


def overview_dashboard(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Build the full overview dashboard for the period."""
    return metrics.overview_dashboard(spark, source, time_range=PERIOD)


def kpi_comparison(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compare the period's KPIs with those of the previous period."""
    return metrics.kpi_comparison(spark, source, CLOSING_DAY)


def kpi_sparklines(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute daily KPIs for the period."""
    return metrics.kpi_sparklines(spark, source, PERIOD)


def daily_pnl(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute daily realised PnL for the period."""
    return metrics.daily_pnl(spark, source, PERIOD)


def daily_active_traders(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count daily active traders for the period."""
    return metrics.daily_active_traders(spark, source, PERIOD)


def top_coin_series(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute daily volume for the period's top five symbols."""
    return metrics.top_coin_series(spark, source, PERIOD)


def coin_leaderboard(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the period's top ten symbols."""
    return metrics.coin_leaderboard(spark, source, PERIOD)


def traders_by_volume_tier(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Group the period's new traders by volume tier."""
    return metrics.traders_by_volume_tier(spark, source, PERIOD)


def traders_by_pnl_cohort(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Group the period's new traders by PnL cohort."""
    return metrics.traders_by_pnl_cohort(spark, source, PERIOD)


def retention_curve(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute retention for the period's cohorts."""
    return metrics.retention_curve(spark, source, PERIOD)


def churn_model(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Predict churn for the last two weeks of the period."""
    return learning.churn_model(spark, source, CHURN_CUTOFF)


def liquidation_model(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Predict liquidations for the last twenty days of the period."""
    return learning.liquidation_model(
        spark, source, LIQUIDATION_TRAINED_THROUGH, LIQUIDATION_SCORED_THROUGH
    )
