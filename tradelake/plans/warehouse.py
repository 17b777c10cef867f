"""Definitions and refresh logic for the warehouse's eight staging, intermediate and mart tables."""

from collections.abc import Callable, Iterable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from tradelake.defaults import LOOKBACK_DAYS
from tradelake.functions.money import cast_decimals_to_double
from tradelake.models.cohorts import cohort_retention, trader_cohorts
from tradelake.models.positions import open_interest
from tradelake.models.staging import STAGED_FILL_KEY
from tradelake.models.traders import pnl_distribution, trader_daily, trader_summary
from tradelake.operators.rows import deduplicate_by_key, union_by_name
from tradelake.plans.loads import backfill_fills, load_fills, load_positions
from tradelake.session import run_in_parallel
from tradelake.sources.catalog import SourceLike
from tradelake.sources.files import load_paths
from tradelake.sources.table import VacuumResult, Table


class TableSpec(NamedTuple):
    """A table's layer, partition column, and SQL expressions for its USD reconciliation amount and row date."""

    layer: str
    partition_by: str | None = None
    amount: str = "null"
    day: str = "null"


TABLES = {
    "stage_fills": TableSpec("staging", "trade_date", "volume_usd", "trade_date"),
    "stage_positions": TableSpec(
        "staging", "snapshot_date", "abs(notional)", "snapshot_date"
    ),
    "trader_daily": TableSpec("intermediate", "trade_date", "volume_usd", "trade_date"),
    "trader_cohorts": TableSpec("intermediate", day="first_trade_date"),
    "trader_summary": TableSpec(
        "marts", amount="lifetime_volume_usd", day="first_trade_date"
    ),
    "cohort_retention": TableSpec("marts", day="active_week"),
    "pnl_distribution": TableSpec("marts", amount="bucket_volume_usd"),
    "open_interest": TableSpec("marts", amount="gross_oi_usd", day="snapshot_date"),
}

VIEWS = ("trader_daily", "trader_summary", "cohort_retention")


class Warehouse:
    """Manages the warehouse tables, each stored at ``<root>/<layer>/<name>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        """Return the table's directory path."""
        return f"{self.root}/{TABLES[name].layer}/{name}"

    def table(self, name: str) -> Table:
        """Return the underlying ``Table``, which stores summed amounts as exact decimals."""
        return Table(self.spark, self.path(name), TABLES[name].partition_by)

    def read(self, name: str) -> DataFrame:
        """Read a table in its published schema, with decimal amounts cast to double."""
        return cast_decimals_to_double(self.table(name).read())

    def read_stored(self) -> dict[str, DataFrame]:
        """Read all tables in their storage schemas, keyed by table name."""
        return dict(
            zip(
                TABLES,
                run_in_parallel(
                    self.spark, lambda name: self.table(name).read(), TABLES
                ),
            )
        )

    def build(self, df: DataFrame, **models: Callable[[DataFrame], DataFrame]) -> None:
        """Apply the models to ``df`` in parallel, overwriting each named table with its model's output."""
        run_in_parallel(
            self.spark, lambda name: self.table(name).replace(models[name](df)), models
        )

    def build_trader_tables(
        self, staged_fills: DataFrame, has_repeats: bool = False
    ) -> None:
        """Rebuild the two intermediate tables, then rebuild the trader marts from the stored ``trader_daily``.

        ``has_repeats`` deduplicates fills for ``trader_daily`` only, since duplicates cannot change a first trade.
        """

        def aggregate_daily(fills: DataFrame) -> DataFrame:
            return trader_daily(
                deduplicate_by_key(fills, STAGED_FILL_KEY) if has_repeats else fills
            )

        self.build(
            staged_fills, trader_daily=aggregate_daily, trader_cohorts=trader_cohorts
        )
        self.build(
            self.table("trader_daily").read(),
            trader_summary=trader_summary,
            cohort_retention=cohort_retention,
            pnl_distribution=pnl_distribution,
        )

    def build_position_tables(
        self, source: SourceLike, as_of: date, lookback_days: int
    ) -> None:
        """Reload ``stage_positions`` and rebuild ``open_interest``."""
        staging_table = self.table("stage_positions")
        load_positions(source, staging_table, as_of, lookback_days)
        self.build(staging_table.read(), open_interest=open_interest)

    def expose_views(self, names: Iterable[str] = VIEWS) -> None:
        """Register tables as temp views of the same name. Defaults to the tables used by the dashboard."""
        for name in names:
            self.read(name).createOrReplaceTempView(name)

    def totals(self) -> DataFrame:
        """Return each table's row count and USD total. Tables built from the same source have equal USD totals."""
        return union_by_name(
            _table_stats(*item) for item in self.read_stored().items()
        ).drop("first_date", "last_date")

    def outside_totals(self) -> DataFrame:
        """Return each table's row count, USD total and date range as an external reader would see them.

        Scans every Parquet file under the table's directory.
        """

        def compute_stats(name: str) -> DataFrame:
            return _table_stats(
                name,
                load_paths(
                    self.spark, [self.path(name)], schema=self.table(name).schema()
                ),
            )

        return union_by_name(run_in_parallel(self.spark, compute_stats, TABLES)).drop(
            "layer"
        )

    def reclaim(self, retention: int = 0) -> dict[str, VacuumResult]:
        """Vacuum each table, keeping its last ``retention`` superseded versions. See ``Table.reclaim``."""
        return dict(
            zip(
                TABLES,
                run_in_parallel(
                    self.spark, lambda name: self.table(name).reclaim(retention), TABLES
                ),
            )
        )


def refresh(
    spark: SparkSession,
    source: SourceLike,
    root: str,
    as_of: date,
    full_refresh: bool = False,
    lookback_days: int = LOOKBACK_DAYS,
) -> Warehouse:
    """Load new fills, reload positions and rebuild all downstream tables in the warehouse at ``root``.

    Handles both initial and incremental loads; ``full_refresh`` discards the staged fills.
    Each table is updated atomically and the staged fills are the only state kept between runs,
    so a run that fails at any point can be recovered by rerunning it.
    """
    warehouse = Warehouse(spark, root)

    def refresh_fills() -> None:
        staging_table = warehouse.table("stage_fills")
        load_fills(source, staging_table, as_of, lookback_days, full_refresh)
        warehouse.build_trader_tables(staging_table.read())

    def refresh_positions() -> None:
        warehouse.build_position_tables(source, as_of, lookback_days)

    run_in_parallel(spark, lambda task: task(), [refresh_fills, refresh_positions])
    warehouse.expose_views()
    return warehouse


def backfill(
    spark: SparkSession,
    source: SourceLike,
    root: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> Warehouse:
    """Backfill historical and late-arriving fills from a range of date partitions and rebuild the trader tables.

    Reads all partitions by default. As with ``refresh``, a failed run can be recovered by rerunning it.
    """
    warehouse = Warehouse(spark, root)
    staging_table = warehouse.table("stage_fills")
    backfill_fills(source, staging_table, first_day, last_day)
    warehouse.build_trader_tables(staging_table.read())
    warehouse.expose_views()
    return warehouse


def _table_stats(name: str, df: DataFrame) -> DataFrame:
    spec = TABLES[name]
    return df.select(
        lit(name).alias("table_name"),
        lit(spec.layer).alias("layer"),
        count("*").alias("row_count"),
        F.sum(expr(spec.amount)).cast("double").alias("total_usd"),
        F.min(expr(spec.day).cast("date")).alias("first_date"),
        F.max(expr(spec.day).cast("date")).alias("last_date"),
    )
