"""Warehouse jobs that read raw data and materialize a result.

Each job writes to ``target``, or to a new path in the shared directory, and returns the stored result.
Omitted run dates default to today.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, zeroifnull

from tradelake.defaults import LOOKBACK_DAYS, today
from tradelake.functions.money import cast_decimals_to_double
from tradelake.models import cohorts, positions, staging, traders
from tradelake.operators.rows import union_by_name
from tradelake.plans.loads import load_fills, load_positions, lookback
from tradelake.plans.nightly import HEADLINES_PATH, run_nightly, get_report_table
from tradelake.plans.revisions import apply_revisions, build_base_fills
from tradelake.plans.warehouse import Warehouse, backfill, refresh
from tradelake.session import new_checkpoint_path
from tradelake.sources.catalog import Source, SourceLike
from tradelake.sources.reader import read_dataset
from tradelake.sources.table import Table, materialize


def full_refresh(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Rebuild all eight tables from the last 30 days and return row counts and USD totals per table."""
    target = target or new_checkpoint_path(spark, "warehouse")
    return refresh(spark, source, target, as_of or today(), full_refresh=True).totals()


def daily_refresh(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    run_days: Sequence[date] = (),
) -> DataFrame:
    """Run a refresh for each run day, using the data delivered by that day, and return table totals."""
    return (
        _run_refreshes(spark, source, target, run_days or [today()])
        .totals()
        .drop("layer")
    )


def nightly_run(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Run the nightly job and return table row counts and headline KPIs for the current and previous periods.

    The retention table's row count is excluded because it depends on the day of the week.
    """
    warehouse = run_nightly(
        spark, source, target or new_checkpoint_path(spark, "warehouse"), day
    )
    totals = warehouse.totals().filter(col("table_name") != "cohort_retention")
    kpis = (
        get_report_table(warehouse, HEADLINES_PATH)
        .read()
        .toDF("name", "current", "previous", "change")
    )
    counts = totals.select(
        lit("rows"), "table_name", col("row_count").cast("double")
    ).toDF("section", "name", "value")
    return union_by_name(
        [counts, kpis.unpivot("name", ["current", "previous"], "section", "value")]
    )


def vacuum_warehouse(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    run_days: Sequence[date] = (),
    retention: int = 0,
) -> DataFrame:
    """Run the scheduled refreshes, vacuum superseded files and return table totals as seen by external readers."""
    warehouse = _run_refreshes(spark, source, target, run_days or [today()])
    warehouse.reclaim(retention)
    return warehouse.outside_totals()


def backfill_history(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    run_days: Sequence[date] = (),
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Run the scheduled refreshes, backfill missed fills and return daily metrics before and after the backfill."""
    warehouse = _run_refreshes(spark, source, target, run_days or [today()])
    before = _daily_metrics(
        warehouse, "fills_before", "volume_before_usd", "new_traders_before"
    )
    backfill(spark, source, warehouse.root, first_day, last_day)
    after = _daily_metrics(
        warehouse, "fills_after", "volume_after_usd", "new_traders_after"
    )
    metrics = union_by_name(df for pair in zip(before, after) for df in pair)
    totals = (zeroifnull(F.sum(name)).alias(name) for name in metrics.columns[1:])
    return cast_decimals_to_double(metrics.groupBy("trade_date").agg(*totals))


def stage_fills(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    as_of: date | None = None,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Stage the perp fills in the lookback window with a full refresh."""
    table = Table(
        spark, target or new_checkpoint_path(spark, "stage_fills"), "trade_date"
    )
    load_fills(source, table, as_of or today(), lookback_days, full_refresh=True)
    return cast_decimals_to_double(table.read())


def load_fills_incremental(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    run_days: Sequence[date] = (),
) -> DataFrame:
    """Incrementally load staged fills for each run day, using the data delivered by that day."""
    table = Table(
        spark, target or new_checkpoint_path(spark, "stage_fills"), "trade_date"
    )
    for day in run_days or [today()]:
        load_fills(Source.of(source).until(day), table, day)
    return cast_decimals_to_double(table.read())


def upsert_fill_revisions(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Upsert revisions into ``<target>/fills``, creating it on the first run. Invalid ones go to ``quarantine``."""
    target = target or new_checkpoint_path(spark, "revised_fills")
    fills = Table(spark, f"{target}/fills", "trade_date")
    if fills.is_empty():
        fills.replace(build_base_fills(read_dataset(spark, source, "fills")))
    quarantine = Table(spark, f"{target}/quarantine", "date")
    apply_revisions(read_dataset(spark, source, "fill_revisions"), fills, quarantine)
    return fills.read()


def stage_positions(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    as_of: date | None = None,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Stage the latest snapshot per position and day in the lookback window."""
    table = Table(
        spark, target or new_checkpoint_path(spark, "stage_positions"), "snapshot_date"
    )
    load_positions(source, table, as_of or today(), lookback_days)
    return table.read()


def trader_daily(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Aggregate perp activity by day, trader and symbol over the full history."""
    return cast_decimals_to_double(
        materialize(_load_trader_daily(spark, source), target, "trade_date")
    )


def trader_cohorts(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Find each wallet's first perp trade and weekly cohort."""
    return materialize(
        cohorts.trader_cohorts(_load_conformed_fills(spark, source)), target
    )


def trader_summary(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Compute lifetime perp metrics per trader, including an exact volume percentile."""
    return cast_decimals_to_double(
        materialize(traders.trader_summary(_load_trader_daily(spark, source)), target)
    )


def cohort_retention(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Compute each weekly cohort's retention rate in each subsequent week."""
    result = materialize(
        cohorts.cohort_retention(_load_conformed_fills(spark, source)), target
    )
    return result.orderBy("cohort_week", "active_week")


def cohort_sizes(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Count traders by the week of their first perp trade."""
    return materialize(
        cohorts.cohort_sizes(
            cohorts.trader_cohorts(_load_conformed_fills(spark, source))
        ),
        target,
    )


def active_weeks(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Return the weeks in which each trader traded perps."""
    return materialize(
        cohorts.active_weeks(_load_conformed_fills(spark, source)), target
    )


def cohort_value(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Compute each weekly cohort's volume and fees by week, to estimate a new trader's lifetime value."""
    ltv = cohorts.cohort_value(
        _load_trader_daily(spark, source),
        cohorts.trader_cohorts(_load_conformed_fills(spark, source)),
    )
    return cast_decimals_to_double(materialize(ltv, target))


def pnl_distribution(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Compute the distribution of traders across lifetime perp PnL tiers."""
    result = materialize(
        traders.pnl_distribution(_load_staged_fills(spark, source)), target
    )
    return cast_decimals_to_double(result).orderBy(desc("avg_pnl"))


def open_interest(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    as_of: date | None = None,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Compute daily open interest and leverage per market over the lookback window."""
    snapshots = read_dataset(
        spark, lookback(source, as_of or today(), lookback_days), "perp_snapshots"
    )
    return materialize(
        positions.open_interest(staging.stage_positions(snapshots)), target
    )


def _run_refreshes(
    spark: SparkSession,
    source: SourceLike,
    target: str | None,
    run_days: Sequence[date],
) -> Warehouse:
    target = target or new_checkpoint_path(spark, "warehouse")
    for day in run_days:
        refresh(spark, Source.of(source).until(day), target, day)
    return Warehouse(spark, target)


def _daily_metrics(
    warehouse: Warehouse, fills: str, volume: str, new_traders: str
) -> list[DataFrame]:
    """Return rows from the current table versions that sum to daily metrics, using the given column names."""
    staged, daily, first_trades = (
        warehouse.table(name).read()
        for name in ("stage_fills", "trader_daily", "trader_cohorts")
    )
    return [
        staged.select("trade_date", lit(1).alias(fills)),
        daily.select("trade_date", col("volume_usd").alias(volume)),
        first_trades.select(
            col("first_trade_date").alias("trade_date"), lit(1).alias(new_traders)
        ),
    ]


def _load_staged_fills(spark: SparkSession, source: SourceLike) -> DataFrame:
    return staging.stage_fills(read_dataset(spark, source, "perp_fills"))


def _load_trader_daily(spark: SparkSession, source: SourceLike) -> DataFrame:
    return traders.trader_daily(_load_staged_fills(spark, source))


def _load_conformed_fills(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Load staged fills without deduplication, saving a shuffle when duplicates do not affect the result."""
    return staging.conform_fills(read_dataset(spark, source, "perp_fills"))
