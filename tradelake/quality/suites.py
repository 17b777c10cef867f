"""Data quality check suites for warehouse tables and for raw data before ingestion."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tradelake.functions.tiers import PNL_BUCKETS, labels
from tradelake.plans.warehouse import Warehouse
from tradelake.quality.checks import (
    Check,
    Relationship,
    Unique,
    greater_than,
    accepted_values,
    in_range,
    not_null,
    failing_rows,
    run_checks,
)
from tradelake.sources.table import materialize

# Accepted values for categorical columns, as documented by the exchange.
SIDES = ("buy", "sell")
LEVERAGE_TYPES = ("cross", "isolated")
ACCOUNT_MODES = ("standard", "dex_abstraction", "unified", "portfolio_margin")
DIRECTIONS = (
    "Open Long",
    "Open Short",
    "Close Long",
    "Close Short",
    "Long > Short",
    "Short > Long",
    "Liquidated Cross Long",
    "Liquidated Cross Short",
    "Liquidated Isolated Long",
    "Liquidated Isolated Short",
    "Auto-Deleveraging",
    "Partial Borrow Liquidation",
    "Backstop Borrow Liquidation",
    "Settlement",
    "Net Child Vaults",
    "Buy",
    "Sell",
    "Spot Dust Conversion",
)

WAREHOUSE_KEYS = {
    "stage_fills": ("trade_id", "trader"),
    "stage_positions": ("snapshot_date", "trader", "market"),
    "trader_daily": ("trade_date", "trader", "base_symbol"),
    "trader_cohorts": ("trader",),
    "trader_summary": ("trader",),
    "cohort_retention": ("cohort_week", "active_week"),
    "pnl_distribution": ("pnl_bucket",),
    "open_interest": ("snapshot_date", "market"),
}


def warehouse_checks() -> list[Check]:
    """Return uniqueness and not-null checks for each table's primary key, plus column-specific checks."""
    return [
        *(Unique(table, key) for table, key in WAREHOUSE_KEYS.items()),
        *(
            not_null(table, column)
            for table, key in WAREHOUSE_KEYS.items()
            for column in key
        ),
        not_null("stage_fills", "timestamp"),
        not_null("trader_cohorts", "first_trade_date"),
        not_null("trader_cohorts", "cohort_week"),
        Relationship("trader_daily", ["trader"], "stage_fills", ["trader"]),
        in_range("trader_summary", "volume_percentile", 1, 100),
        in_range("cohort_retention", "retention_rate", 0, 1),
        accepted_values("pnl_distribution", "pnl_bucket", labels(PNL_BUCKETS)),
    ]


def validate(warehouse: Warehouse) -> DataFrame:
    """Run all warehouse checks against the tables as stored."""
    return run_checks(warehouse.read_stored(), warehouse_checks()).withColumn(
        "passed", col("failures") == 0
    )


def store_failures(warehouse: Warehouse, report: DataFrame, root: str) -> None:
    """Write the failing rows for each failed check in ``report`` to ``<root>/<table>/<check>/<columns>``."""
    failed_checks = set(
        report.filter(~col("passed"))
        .select("table_name", "check_name", "column_names")
        .collect()
    )
    tables = warehouse.read_stored()
    for check in warehouse_checks():
        check_key = (check.table, check.kind, ",".join(check.columns))
        if check_key in failed_checks:
            materialize(failing_rows(tables, check), "/".join([root, *check_key]))


def raw_value_checks() -> list[Check]:
    """Return column value checks for fills, fill revisions and position snapshots."""
    checks = [
        accepted_values("perp_snapshots", "leverage_type", LEVERAGE_TYPES),
        accepted_values("perp_snapshots", "account_mode", ACCOUNT_MODES),
        in_range("perp_snapshots", "leverage", 1, 50),
    ]
    for table in ("fills", "fill_revisions"):
        checks += [
            not_null(table, column)
            for column in ("trade_id", "address", "timestamp", "base_symbol")
        ]
        checks += [
            accepted_values(table, "side", SIDES),
            accepted_values(table, "direction", DIRECTIONS),
        ]
        checks += [greater_than(table, "price", 0), greater_than(table, "size", 0)]
    return checks


def raw_key_checks() -> dict[str, Check]:
    """Return uniqueness and referential integrity checks for the raw datasets, keyed by check name."""
    return {
        "unique_revision": Unique("fill_revisions", ["revision_id"]),
        "unique_fill": Unique("fills", ["trade_id", "address"]),
        "revision_has_trade": Relationship(
            "fill_revisions", ["trade_id"], "fills", ["trade_id"]
        ),
        "holder_has_fills": Relationship(
            "perp_snapshots", ["user"], "fills", ["address"]
        ),
    }
