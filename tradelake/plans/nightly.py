"""The nightly pipeline, exposed as a single entry point for a scheduler."""

from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from tradelake.defaults import LOOKBACK_DAYS
from tradelake.metrics.dashboard import publish_overview
from tradelake.metrics.queries import kpi_comparison
from tradelake.metrics.view import TimeRange
from tradelake.plans.warehouse import Warehouse, refresh
from tradelake.quality.delivery import freshness
from tradelake.quality.queries import ERROR_HOURS, WARN_HOURS
from tradelake.quality.suites import validate
from tradelake.session import run_in_parallel
from tradelake.sources.catalog import SourceLike
from tradelake.sources.reader import read_datasets
from tradelake.sources.table import Table, materialize

FRESHNESS_PATH = "reports/freshness"
ASSERTIONS_PATH = "reports/assertions"
HEADLINES_PATH = "reports/headlines"
OVERVIEW_PATH = "reports/overview"


def run_nightly(
    spark: SparkSession, source: SourceLike, root: str, run_date: date | None = None
) -> Warehouse:
    """Check source freshness, refresh the warehouse at ``root``, validate it and publish the dashboard.

    The current time is captured once, and all periods are relative to ``run_date`` (default: today in UTC). Results
    are written under ``<root>/reports``; stale sources and failed assertions do not fail the job. Headline KPIs
    are computed from the lake, because a recently created warehouse does not cover the previous period.
    """
    now = datetime.now(UTC)
    run_date = run_date or now.date()
    statuses = freshness(
        read_datasets(spark, source, "fills", "perp_snapshots"),
        [now],
        WARN_HOURS,
        ERROR_HOURS,
    )
    materialize(statuses, f"{root}/{FRESHNESS_PATH}")
    warehouse = refresh(spark, source, root, run_date)
    report_jobs = [
        lambda: materialize(validate(warehouse), f"{root}/{ASSERTIONS_PATH}"),
        lambda: materialize(
            kpi_comparison(spark, source, run_date), f"{root}/{HEADLINES_PATH}"
        ),
        lambda: publish_overview(
            spark, f"{root}/{OVERVIEW_PATH}", TimeRange.ending(run_date, LOOKBACK_DAYS)
        ),
    ]
    run_in_parallel(spark, lambda job: job(), report_jobs)
    return warehouse


def get_report_table(warehouse: Warehouse, report_path: str) -> Table:
    """Return the latest nightly report at ``FRESHNESS_PATH``, ``ASSERTIONS_PATH`` or ``HEADLINES_PATH``."""
    return Table(warehouse.spark, f"{warehouse.root}/{report_path}")
