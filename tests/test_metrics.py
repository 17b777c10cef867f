import pytest
from pyspark.sql.functions import col

from tests.rows import day, make_fill, make_df, values
from tradelake.functions.money import cast_decimals_to_double
from tradelake.metrics.definitions import fills_view, retention_view, traders_view
from tradelake.metrics.view import TimeRange
from tradelake.models.cohorts import cohort_retention
from tradelake.models.staging import stage_fills
from tradelake.models.traders import trader_daily, trader_summary


@pytest.fixture(scope="module")
def daily(spark):
    fills = [
        make_fill(1, "a", "2026-03-31", price=100, realized_pnl="-0.3"),
        make_fill(2, "a", "2026-04-01", price=20, realized_pnl="0.1"),
        make_fill(3, "a", "2026-04-01", price=20, base_symbol=None, crossed=False),
        make_fill(4, "b", "2026-04-01", price=20, realized_pnl="0.2"),
    ]
    return cast_decimals_to_double(
        trader_daily(stage_fills(make_df(spark, "fills", fills)))
    )


def test_ungrouped_measures(daily):
    measures = ["unique_traders", "avg_trade_size", "taker_ratio", "total_pnl"]
    assert values(fills_view(daily).query(measures), *measures) == [(2, 40, 0.75, 0)]


def test_query_with_dimension_filter_range_and_grain(daily):
    april = TimeRange.ending(day("2026-04-30"), 30)
    result = fills_view(daily).query(
        ["total_trades"], ["trader"], col("base_symbol") == "AAA", april, "week"
    )
    assert values(result, "period", "trader", "total_trades") == [
        (day("2026-03-30"), trader, 1) for trader in "ab"
    ]


def test_filter_on_a_computed_dimension(daily):
    view = traders_view(trader_summary(daily))
    result = view.query(
        ["total_volume"], where="pnl_cohort = '-1k to 0'", grain="quarter"
    )
    assert values(result, "period", "total_volume") == [(day("2026-01-01"), 140)]


def test_percent_change_is_relative_to_absolute_previous_value(daily):
    comparison = fills_view(daily).compare(
        ["total_pnl", "total_liquidations"], TimeRange.ending(day("2026-04-01"), 1)
    )
    assert values(comparison, "measure", "percent_change") == [
        ("total_liquidations", None),
        ("total_pnl", 2),
    ]


def test_compare_returns_null_for_empty_period(daily):
    comparison = fills_view(daily).compare(
        ["unique_traders"], TimeRange.ending(day("2026-04-02"), 1)
    )
    assert values(comparison, "current_value", "previous_value", "percent_change") == [
        (None, 2, None)
    ]


def test_share_is_null_when_total_is_zero(daily):
    assert values(
        fills_view(daily).percent_of_total(["total_pnl"], "trader"), "share"
    ) == [None, None]


@pytest.mark.parametrize(
    ("request_of", "complaint"),
    [
        (lambda daily: fills_view(daily).query(["profit"]), "unknown measure"),
        (lambda daily: fills_view(daily).query([]), "at least one"),
        (
            lambda daily: fills_view(daily).query(["total_pnl"], ["volume_usd"]),
            "unknown dimension",
        ),
        (
            lambda daily: fills_view(daily).query(["total_pnl"], grain="hour"),
            "no grain",
        ),
        (
            lambda daily: retention_view(cohort_retention(daily)).query(
                ["cohort_size"], grain="day"
            ),
            "no grain",
        ),
        (
            lambda daily: fills_view(daily).percent_of_total(["taker_ratio"], "trader"),
            "no share",
        ),
    ],
)
def test_invalid_queries_raise(daily, request_of, complaint):
    with pytest.raises(ValueError, match=complaint):
        request_of(daily)
