"""Verify that each data quality check detects the violations injected for it."""

import pyarrow as pa
import pytest

from tests.rows import parse_utc, day, make_fill, make_df, position, make_trade, values
from tradelake.functions.utc import HOUR, MILLISECOND
from tradelake.quality import audits, checks, delivery
from tradelake.quality.suites import warehouse_checks


@pytest.fixture
def faulty(spark):
    child = {
        "id": [1, 2, 3, 4, 5],
        "key": ["a", "x", "x", None, None],
        "rate": [0.0, 1.0, 1.5, None, 0.5],
    }
    parent = {"name": ["a", "a", None]}
    return {
        "child": spark.createDataFrame(pa.table(child)),
        "parent": spark.createDataFrame(pa.table(parent)),
    }


@pytest.mark.parametrize(
    ("define", "failures", "offending_ids"),
    [
        (lambda: checks.not_null("child", "key"), 2, [4, 5]),
        (lambda: checks.in_range("child", "rate", 0, 1), 1, [3]),
        (lambda: checks.greater_than("child", "rate", 0), 1, [1]),
        (lambda: checks.accepted_values("child", "key", ["a", "X"]), 2, [2, 3]),
        (lambda: checks.Unique("child", ["key"]), 2, [2, 3, 4, 5]),
        (lambda: checks.Unique("child", ["key"], skip_nulls=True), 1, [2, 3]),
        (lambda: checks.Unique("child", ["key", "rate"]), 0, []),
        (lambda: checks.Relationship("child", ["key"], "parent", ["name"]), 2, [2, 3]),
    ],
)
def test_check_reports_failure_count_and_failing_rows(
    faulty, define, failures, offending_ids
):
    check = define()
    assert values(checks.run_checks(faulty, [check]), "rows_checked", "failures") == [
        (5, failures)
    ]
    assert values(checks.failing_rows(faulty, check), "id") == offending_ids


def test_checks_pass_on_an_empty_table(faulty):
    suite = [checks.not_null("child", "key"), checks.Unique("child", ["key"])]
    report = checks.run_checks({"child": faulty["child"].limit(0)}, suite)
    assert values(report, "rows_checked", "failures") == [(0, 0)] * 2


def test_warehouse_has_thirty_distinct_checks(spark):
    assert (
        len({(check.table, check.kind, *check.columns) for check in warehouse_checks()})
        == 30
    )


def test_freshness_thresholds_are_exclusive(spark):
    latest_timestamp = parse_utc("2026-04-06 12:00")
    ages = [
        -HOUR,
        12 * HOUR,
        12 * HOUR + MILLISECOND,
        36 * HOUR,
        36 * HOUR + MILLISECOND,
    ]
    datasets = {"fills": make_df(spark, "fills", [make_fill(1, "a", latest_timestamp)])}
    freshness_df = delivery.freshness(
        datasets, [latest_timestamp + age for age in ages], 12, 36
    )
    assert [status for _, status in values(freshness_df, "checked_at", "status")] == [
        "pass",
        "pass",
        "warn",
        "warn",
        "error",
    ]


def test_empty_source_fails_freshness_and_completeness(spark):
    datasets = {
        "fills": make_df(spark, "fills", []),
        "positions": make_df(spark, "perp_snapshots", [position("a")]),
    }
    freshness_df = delivery.freshness(datasets, [parse_utc("2026-04-06 03:00")], 12, 36)
    assert values(freshness_df, "source", "age_hours", "status") == [
        ("fills", None, "error"),
        ("positions", 3, "pass"),
    ]
    assert values(
        delivery.completeness(datasets),
        "dataset",
        "date",
        "row_count",
        "late_rows",
        "days_since_data",
    ) == [
        ("fills", day("2026-04-06"), 0, 0, None),
        ("positions", day("2026-04-06"), 1, None, 0),
    ]


def test_trade_pairing_classifies_each_fault(spark):
    fills = [
        make_fill(0, "a"),
        make_fill(0, "b", side="sell", crossed=False, date=day("2026-04-09")),
        *[make_fill(1, "a")] * 2,
        *[*make_trade(2, "a", "b"), make_fill(2, "c")],
        *[make_fill(3, "a"), make_fill(3, "b", crossed=False)],
        *[make_fill(4, "a"), make_fill(4, "b", side="sell")],
        *[
            make_fill(5, "a"),
            make_fill(5, "b", side="sell", crossed=False, price="10.0000000001"),
        ],
    ]
    faults = values(
        audits.trade_pairing(make_df(spark, "fills", fills)), "trade_id", "fault"
    )
    assert faults == list(
        enumerate(["missing_side", "extra_side", "sides", "roles", "terms"], 1)
    )


def test_position_continuity_detects_missing_fill_across_weeks(spark):
    fills = [make_fill(1, "a", "2026-03-01", start_position=5)]
    fills += [make_fill(3, "a", start_position=8), make_fill(4, "a", start_position=9)]
    gaps = audits.position_continuity(make_df(spark, "fills", fills))
    assert values(gaps, "trade_id", "previous_trade_id", "gap") == [(3, 1, 2)]
