"""Test warehouse models against hand-calculated results."""

from tests.rows import day, make_fill, make_df, position, make_trade, values
from tradelake.models.cohorts import cohort_retention, cohort_value, trader_cohorts
from tradelake.models.positions import open_interest
from tradelake.models.staging import stage_fills, stage_positions
from tradelake.models.traders import pnl_distribution, trader_daily, trader_summary


def build_trader_daily(spark, fills):
    return trader_daily(stage_fills(make_df(spark, "fills", fills)))


def test_staging_deduplicates_fills_and_keeps_both_trade_sides(spark):
    staged = stage_fills(
        make_df(spark, "fills", make_trade(1, "a", "b", price=10, size=2) * 3)
    )
    assert values(staged, "trader", "volume_usd") == [("a", 20), ("b", 20)]


def test_staging_keeps_latest_snapshot_per_position(spark):
    snapshots = [
        position("a", file_name="99_1000.parquet", size=1.0),
        position("a", file_name="100_2000.parquet", size=2.0),
        position("a", file_name="latest.parquet", size=3.0),
        position("closed at noon", file_name="99_1000.parquet", size=4.0),
        position("only undated", file_name="latest.parquet", size=5.0),
    ]
    assert values(
        stage_positions(make_df(spark, "perp_snapshots", snapshots)), "size"
    ) == [2, 4, 5]


def test_null_crossed_flag_is_neither_taker_nor_maker(spark):
    fills = [
        make_fill(trade_id, "a", crossed=crossed)
        for trade_id, crossed in enumerate([True, True, False, None])
    ]
    assert values(
        build_trader_daily(spark, fills), "trade_count", "taker_fills", "maker_fills"
    ) == [(4, 2, 1)]


def test_retention_declines_and_skips_empty_weeks(spark):
    fills = [
        *make_trade(1, "a", "b", "2024-01-01"),
        make_fill(2, "a", "2024-01-08"),
        make_fill(3, "b", "2024-01-28 23:59"),
    ]
    retention = values(
        cohort_retention(build_trader_daily(spark, fills)),
        "weeks_since_first_trade",
        "cohort_size",
        "retention_rate",
    )
    assert retention == [(0, 2, 1.0), (1, 2, 0.5), (3, 2, 0.5)]


def test_cohort_fees_per_trader_include_churned_traders(spark):
    staged = stage_fills(
        make_df(
            spark,
            "fills",
            [*make_trade(1, "a", "b", fee=3), make_fill(2, "a", "2026-04-13", fee=4)],
        )
    )
    result = cohort_value(trader_daily(staged), trader_cohorts(staged))
    assert values(result, "active_week", "lifetime_fees_per_trader") == [
        (day("2026-04-06"), 3),
        (day("2026-04-13"), 5),
    ]


def test_lifetime_trade_size_is_a_mean_of_daily_means(spark):
    fills = [
        make_fill(0, "a", price=100),
        *(make_fill(trade_id, "a", "2026-04-07", price=20) for trade_id in (1, 2, 3)),
    ]
    assert values(
        trader_summary(build_trader_daily(spark, fills)),
        "active_days",
        "avg_trade_size_usd",
    ) == [(2, 60)]


def test_volume_ties_break_by_trader_despite_float_rounding(spark):
    fills = [
        make_fill(1, "a", price="0.1"),
        make_fill(2, "a", "2026-04-07", price="0.2"),
        make_fill(3, "b", price="0.3"),
    ]
    assert values(
        trader_summary(build_trader_daily(spark, fills)), "trader", "volume_percentile"
    ) == [("a", 1), ("b", 2)]


def test_zero_net_pnl_is_breakeven(spark):
    fills = [
        make_fill(n, "a", f"2026-04-0{n}", realized_pnl=pnl)
        for n, pnl in enumerate(["0.1", "0.2", "-0.3"], 1)
    ]
    assert values(pnl_distribution(build_trader_daily(spark, fills)), "pnl_bucket") == [
        "Breakeven"
    ]


def test_open_interest_for_long_only_market(spark):
    snapshots = [
        position("a", notional=10.0, leverage=1),
        position("b", notional=30.0, leverage=4),
    ]
    result = open_interest(stage_positions(make_df(spark, "perp_snapshots", snapshots)))
    assert values(result, "long_oi_usd", "short_oi_usd", "median_leverage") == [
        (40, None, 2.5)
    ]
