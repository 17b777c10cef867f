"""Data quality reports for a source."""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tradelake.defaults import LOOKBACK_DAYS, today
from tradelake.models.staging import conform_fills
from tradelake.operators.rows import union_by_name
from tradelake.plans.warehouse import Warehouse
from tradelake.quality import audits, delivery, reconcile, suites
from tradelake.quality.checks import run_checks
from tradelake.session import run_in_parallel, new_checkpoint_path
from tradelake.sources.catalog import (
    DAILY_DATASETS,
    PRIMARY_DATASETS,
    Source,
    SourceLike,
)
from tradelake.sources.reader import read_dataset, read_datasets

CHECKED_DATASETS = ("fills", "fill_revisions", "perp_snapshots")
WARN_HOURS = 12
ERROR_HOURS = 36


def quality_report(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Build a scratch warehouse from the full history and report failure counts for its 30 checks.

    Fills are staged without deduplication, so the report also counts duplicates in the source.
    """
    warehouse = Warehouse(
        spark, target or new_checkpoint_path(spark, "trial_warehouse")
    )

    def build_from_fills() -> None:
        staging_table = warehouse.table("stage_fills")
        staging_table.replace(conform_fills(read_dataset(spark, source, "perp_fills")))
        warehouse.build_trader_tables(staging_table.read(), has_repeats=True)

    def build_from_snapshots() -> None:
        warehouse.build_position_tables(source, as_of or today(), LOOKBACK_DAYS)

    run_in_parallel(
        spark, lambda task: task(), [build_from_fills, build_from_snapshots]
    )
    return suites.validate(warehouse)


def source_freshness(
    spark: SparkSession,
    source: SourceLike,
    clocks: Sequence[datetime] = (),
    warn_hours: float = WARN_HOURS,
    error_hours: float = ERROR_HOURS,
) -> DataFrame:
    """Flag stale daily datasets before they affect dashboards, as of each time in ``clocks`` (default: now)."""
    clocks = clocks or [datetime.now(UTC)]
    return delivery.freshness(
        read_datasets(spark, source, *DAILY_DATASETS), clocks, warn_hours, error_hours
    )


def partition_completeness(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Report missing date partitions and late-arriving row counts, per dataset and day."""
    return delivery.completeness(read_datasets(spark, source, *PRIMARY_DATASETS))


def source_value_checks(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count null, out-of-range and unexpected categorical values in the raw data before it is loaded."""
    tables = read_datasets(spark, source, *CHECKED_DATASETS)
    report = run_checks(tables, suites.raw_value_checks(), dated_by="date")
    return report.withColumnRenamed("column_names", "column_name").select(
        "table_name",
        "column_name",
        "check_name",
        "rows_checked",
        "failures",
        "first_date",
        "last_date",
    )


def source_key_checks(spark: SparkSession, source: SourceLike) -> DataFrame:
    """List duplicate and orphaned keys in the raw data."""
    tables = read_datasets(spark, source, *CHECKED_DATASETS)
    violations = (
        check.offenders(tables)
        .withColumnsRenamed({"address": "wallet", "user": "wallet"})
        .withColumn("check_name", lit(name))
        for name, check in suites.raw_key_checks().items()
    )
    return union_by_name(violations).select(
        "check_name", "trade_id", "revision_id", "wallet", "row_count"
    )


def trade_pairing_audit(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find trades that violate the one-maker, one-taker assumption used when halving fill volume."""
    return audits.trade_pairing(read_dataset(spark, source, "fills"))


def position_continuity_audit(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Detect missing perp fills from discontinuities in a trader's position."""
    return audits.position_continuity(read_dataset(spark, source, "perp_fills"))


def book_integrity_audit(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Check order books for empty sides, crossed prices, unsorted levels and missing minutes."""
    return audits.book_integrity(read_dataset(spark, source, "order_books"))


def reconcile_candles(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compare the published one-second candles with the fills they summarise."""
    return reconcile.reconcile_candles_with_fills(
        *read_datasets(spark, source, "candles", "fills").values()
    )


def reconcile_positions(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Check every snapshot position against the trader's latest fill as of the snapshot."""
    return reconcile.reconcile_positions_with_fills(
        *read_datasets(spark, source, "perp_snapshots", "fills").values()
    )


def reconcile_accounts(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Check each account's reported long and short notional against its positions."""
    accounts, snapshots = read_datasets(
        spark, source, "account_values", "perp_snapshots"
    ).values()
    return reconcile.reconcile_accounts_with_positions(
        accounts, snapshots, Source.of(source).native_dex
    )
