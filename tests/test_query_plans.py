"""Check physical plans for performance regressions that small datasets would not reveal."""

import re

import pytest

from tests.rows import day
from tradelake import closing
from tradelake.cli import REPORTS
from tradelake.metrics.definitions import fills_view
from tradelake.metrics.view import TimeRange


@pytest.fixture
def plan(spark, awkward_tables, settings, capsys):
    """Return a function that explains a named report or DataFrame, with auto-broadcast off to mimic large data."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )

    def explain(report):
        if isinstance(report, str):
            report = getattr(closing, report, REPORTS[report])(spark, awkward_tables)
        report.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("liquidations_between", "GreaterThanOrEqual(timestamp"),
        ("candles_between", "LessThan(timestamp"),
        ("kpi_sparklines", "GreaterThanOrEqual(timestamp"),
        ("best_quotes_between", "LessThanOrEqual(block_time_ms"),
        ("twap_execution", "IsNotNull(twap_id"),
    ],
)
def test_filter_is_pushed_down_to_scan(plan, name, pushed):
    assert any(
        pushed in filters
        for filters in re.findall(r"PushedFilters: \[(.*?)\]", plan(name))
    )


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("top_of_book", "sz"),
        ("spread_by_coin", "sz"),
        ("book_integrity_audit", "sz"),
        ("coin_leaderboard", "tx_hash"),
    ],
)
def test_unused_columns_are_pruned(plan, name, unread):
    schemas = re.findall(r"ReadSchema: (.*)", plan(name))
    assert schemas and not any(f"{unread}:" in schema for schema in schemas)


@pytest.mark.parametrize(
    "name", ["top_of_book", "book_depth", "book_levels", "liquidations_between"]
)
def test_row_level_report_does_not_shuffle(plan, name):
    assert "Exchange" not in plan(name)


@pytest.mark.parametrize(
    "name", ["first_fills", "top_positions", "top_accounts", "top_holders"]
)
def test_top_n_limit_is_applied_before_shuffle(plan, name):
    assert re.search(r"WindowGroupLimit .* 20, Partial", plan(name))


@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    [
        ("fill_tape", 1, 4),
        ("position_continuity_audit", 1, 4),
        ("daily_active_traders", 1, 2),
        ("trader_profile", 4, 3),
    ],
)
def test_plan_has_no_redundant_scans_or_shuffles(plan, settings, name, scans, shuffles):
    # Disable AQE: adaptive plans do not show exchange reuse before execution.
    settings({"spark.sql.adaptive.enabled": "false"})
    physical_plan = plan(name)
    assert (physical_plan.count("FileScan"), physical_plan.count("- Exchange")) == (
        scans,
        shuffles,
    )


def test_fill_tape_sort_reuses_window_shuffle(plan):
    physical_plan = plan("fill_tape")
    assert (
        physical_plan.index("Window")
        < physical_plan.index("Exchange")
        == physical_plan.index("Exchange rangepartitioning")
    )


def test_fill_tape_shuffles_only_by_coin_and_slice(plan):
    shuffle_keys = " ".join(re.findall(r"partitioning\((.*?)\)", plan("fill_tape")))
    assert set(re.findall(r"(\w+)#", shuffle_keys)) == {"coin", "_slice"}


def test_each_key_check_runs_in_separate_stage(plan):
    root, *branches = re.split(r"\n {3}[:+]- ", plan("source_key_checks"))
    assert root.endswith("Union")
    assert [re.search("Exchange|Aggregate|Join", branch)[0] for branch in branches] == [
        "Exchange"
    ] * 4


def test_fills_are_aggregated_before_snapshot_reconciliation(plan):
    physical_plan = plan("reconcile_positions")
    assert physical_plan.index("Window") < physical_plan.index("partial_max")


@pytest.mark.parametrize(
    "name",
    [
        "fill_tape",
        "fifo_realized_pnl",
        "taker_slippage",
        "maker_markouts",
        "twap_execution",
    ],
)
def test_windows_partition_by_slice_without_joins_or_python_udfs(plan, name):
    physical_plan = plan(name)
    assert not re.search("Join|Cartesian|SinglePartition|Python", physical_plan)
    windows = re.findall(
        r"windowspecdefinition\((.*?)specifiedwindowframe", physical_plan
    )
    # Only the window over duplicates of a single fill may omit the time slice.
    assert windows and all(
        "_slice" in window or re.match(r"trade_id#\w+, address#", window)
        for window in windows
    )


def test_dashboard_time_range_prunes_date_partitions(spark, awkward_tables, plan):
    view = fills_view(REPORTS["trader_daily"](spark, awkward_tables))
    physical_plan = plan(
        view.query(["total_pnl"], time_range=TimeRange.ending(day("2026-04-30"), 7))
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*trade_date#\d+ >= 2026-04-24", physical_plan
    )
