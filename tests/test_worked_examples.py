"""Test reports against small datasets with hand-calculated expected results."""

import pytest

from tests.rows import (
    parse_utc,
    make_order_book,
    candle,
    day,
    make_fill,
    position,
    make_trade,
    values,
    write_tables,
)
from tradelake import closing
from tradelake.cli import REPORTS


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a named report on the given tables."""

    def run_report(name, options=None, **tables):
        return getattr(closing, name, REPORTS[name])(
            spark, write_tables(tmp_path / name, **tables), **(options or {})
        )

    return run_report


def make_snapshot_file_name(timestamp):
    return f"1_{round(parse_utc(timestamp).timestamp() * 1000)}.parquet"


def make_balance(
    user, token, amount, snapshot_date="2026-04-06", file_name="1_1000.parquet"
):
    balance = {"user": user, "token": token, "balance": amount, "entry_value": 4.0}
    return balance | {"date": day(snapshot_date), "file_name": file_name}


def make_account(user, value=100.0, long=10.0, dex="core"):
    totals = {
        "account_value": value,
        "total_long_notional": long,
        "total_short_notional": 0.0,
    }
    return totals | {
        "user": user,
        "dex": dex,
        "date": day("2026-04-06"),
        "file_name": "1_1000.parquet",
    }


def test_twap_benchmark_uses_candles_from_first_second_to_last_fill(report):
    slices = [make_fill(1, "a", "2026-04-06 12:00:00.500", twap_id=7)]
    slices.append(make_fill(2, "a", "2026-04-06 12:01", twap_id=7, size=3, price=14))
    volumes = {"11:59:59": 999, "12:00:00": 40, "12:01:00": 56, "12:01:01": 999}
    candles = [
        candle(f"2026-04-06 {time}", volume=4, volume_quote=quote)
        for time, quote in volumes.items()
    ]
    result = report("twap_execution", fills=slices * 2, candles=candles * 2)
    assert values(result, "slices", "avg_price", "market_vwap", "participation") == [
        (2, 13, 12, 0.5)
    ]


def test_candle_reconciliation_classifies_each_discrepancy(report):
    fills = [
        make_fill(second, "a", f"2026-04-06 12:00:0{second}.900")
        for second in (0, 1, 3, 4)
    ]
    overrides = {0: {}, 2: {}, 3: {"trade_count": 2, "high": 11}, 4: {"high": 11}}
    candles = [
        candle(f"2026-04-06 12:00:0{second}", **fields)
        for second, fields in overrides.items()
    ]
    faults = values(
        report("reconcile_candles", fills=fills, candles=candles), "timestamp", "fault"
    )
    assert [fault for _, fault in faults] == [
        "no_candle",
        "no_fills",
        "volume",
        "range",
    ]


def test_position_reconciliation_uses_latest_fill_as_of_snapshot(report):
    fills = [
        make_fill(1, "right"),
        make_fill(2, "right", "2026-04-06 12:01", size=5),
        make_fill(3, "wrong", size=2),
    ]
    positions = [
        position(user, file_name=make_snapshot_file_name("2026-04-06 12:00"))
        for user in ("right", "wrong", "unknown")
    ]
    result = report("reconcile_positions", fills=fills, perp_snapshots=positions)
    assert values(result, "positions", "matched", "mismatched", "without_fills") == [
        (3, 1, 1, 1)
    ]


def test_account_reconciliation_classifies_each_discrepancy(report):
    positions = [
        position("sound"),
        position("off"),
        position("sound", market="east:AAA"),
    ]
    accounts = [
        make_account("sound", long=10.01),
        make_account("off", long=10.02),
        make_account("empty"),
        make_account("idle", long=0.0),
    ]
    faults = report(
        "reconcile_accounts", perp_snapshots=positions, account_values=accounts
    )
    assert values(faults, "user", "dex", "fault") == [
        ("empty", "core", "no_positions"),
        ("off", "core", "totals"),
        ("sound", "east", "no_account"),
    ]


def test_book_audit_counts_invalid_snapshots_and_gaps(report):
    books = [
        make_order_book("2026-04-06 12:00", [("9", "1")], []),
        make_order_book("2026-04-06 12:01", [("10", "1")], [("9", "1")]),
        make_order_book("2026-04-06 12:04", [("8", "1"), ("8", "1")], [("10", "1")]),
    ]
    columns = (
        "snapshots",
        "empty_side",
        "crossed",
        "unsorted",
        "missing_minutes",
        "longest_gap_ms",
    )
    assert values(report("book_integrity_audit", order_books=books * 2), *columns) == [
        (3, 1, 1, 1, 2, 180_000)
    ]


def test_trader_profile_uses_only_latest_snapshots(report):
    profile = report(
        "trader_profile",
        fills=[
            make_fill(1, "a", coin="B"),
            make_fill(2, "a", coin="@1", asset_class="spot", size=2),
        ]
        * 2,
        perp_snapshots=[
            position("a", notional=-7.0),
            position("gone", "2026-04-05"),
            position("a", file_name="x"),
        ],
        spot_snapshots=[make_balance("b", "QUSA", 1.0)],
        account_values=[make_account("a"), make_account("a", 300.0, dex="east")],
    )
    columns = (
        "trader",
        "perp_volume_usd",
        "spot_volume_usd",
        "top_coin",
        "gross_notional",
        "largest_account_value",
    )
    assert values(profile, *columns, "tokens_held") == [
        ("a", 10, 20, "@1", 7, 300, 0),
        ("b", 0, 0, None, 0, None, 1),
    ]


def test_daily_report_combines_four_tables(report):
    daily = report(
        "market_daily_report",
        fills=make_trade(1, "a", "b"),
        candles=[
            candle("2026-04-06 23:59:59", close=12),
            candle("2026-04-06"),
            candle("2026-04-07", close=99),
        ],
        perp_snapshots=[
            position("a"),
            position("a", file_name="2_2000.parquet", notional=-30.0),
            position("b"),
        ],
        order_books=[
            make_order_book(f"2026-04-06 12:0{n}", [("9", "1")], [(ask, "1")])
            for n, ask in enumerate(["10", "12"])
        ],
    )
    assert values(
        daily, "traders", "taker_volume_usd", "close", "gross_oi_usd", "avg_spread"
    ) == [(2, 10, 12, 40, 2)]


def test_overlap_counts_distinct_wallets(report):
    wallets = {"A": "abcc", "B": "cd", "C": "e"}
    fills = [
        make_fill(ord(coin) * 9 + n, wallet, coin=coin)
        for coin in wallets
        for n, wallet in enumerate(wallets[coin])
    ]
    overlap = report("market_trader_overlap", fills=fills)
    assert values(overlap, *overlap.columns) == [("A", "B", 3, 2, 1, 0.25)]


def test_basis_uses_last_candle_of_each_overlapping_minute(report):
    native_closes = {"12:00:01": 500, "12:00:59": 101, "12:01:00": 97, "12:02:00": 500}
    candles = [
        candle(f"2026-04-06 {time}", close=close)
        for time, close in native_closes.items()
    ]
    candles += [
        candle(f"2026-04-06 12:0{minute}", coin="east:AAA", dex="east", close=100)
        for minute in (0, 1)
    ]
    basis = report("cross_dex_basis", candles=candles)
    assert values(basis, "minutes", "avg_basis_bps", "max_abs_basis_bps") == [
        (2, -100, 300)
    ]


def test_builder_revenue_counts_trader_as_new_only_once(report):
    builder_fields = {"builder": "front", "builder_fee": 1}
    fills = [
        make_fill(1, "a", **builder_fields),
        make_fill(2, "b", size=3),
        *make_trade(3, "a", "b", "2026-04-13", **builder_fields),
    ]
    weeks = values(
        report("builder_revenue", fills=fills),
        "traders",
        "new_traders",
        "builder_fees",
        "volume_share",
    )
    assert weeks == [(1, 1, 1, 0.25), (2, 1, 2, 1)]


def test_liquidation_ladder_accumulates_notional_at_risk(report):
    positions = [
        position(f"u{n}", liquidation_price=price)
        for n, price in enumerate([11.0, 9.6, 8.5, None])
    ]
    levels = values(
        report("liquidation_ladder", perp_snapshots=positions),
        "move_pct",
        "notional_at_risk",
    )
    assert levels == [(1, 10), (2, 10), (5, 20), (10, 20), (20, 30)]


def test_imbalance_counts_only_takers(report):
    flow = report(
        "order_flow_imbalance",
        fills=[*make_trade(1, "a", "b", size=3), make_fill(2, "c", side="sell")] * 2,
    )
    assert values(flow, "trades", "bought_usd", "sold_usd", "imbalance") == [
        (2, 30, 10, 0.5)
    ]


def test_ranking_reports_return_top_n_and_break_ties_by_name(report):
    options = {"n": 2}
    fills = [
        make_fill(3, "a", price=3),
        make_fill(2, "a", price=2),
        make_fill(1, "a", "2026-04-06 13:00", price=1),
    ]
    assert values(report("first_fills", options, fills=fills), "rank", "price") == [
        (1, 2),
        (2, 3),
    ]
    candles = [candle("2026-04-06", base_symbol=symbol) for symbol in "CCBA"]
    assert values(
        report("top_markets", options, candles=candles), "rank", "base_symbol"
    ) == [(1, "C"), (2, "A")]
    sizes = {"b": 1.0, "a": 1.0, "c": 2.0}
    for name, tables in {
        "top_positions": {
            "perp_snapshots": [
                position(user, size=-size) for user, size in sizes.items()
            ]
        },
        "top_accounts": {
            "account_values": [make_account(*item) for item in sizes.items()]
        },
        "top_holders": {
            "spot_snapshots": [
                make_balance(user, "T", size) for user, size in sizes.items()
            ]
        },
    }.items():
        assert values(report(name, options, **tables), "rank", "user") == [
            (1, "c"),
            (2, "a"),
        ]


def test_symbols_are_ranked_within_reporting_period(report):
    fills = [
        make_fill(size, "a", base_symbol=f"S{size:02}", size=size)
        for size in range(1, 13)
    ]
    fills += [make_fill(20, "b", "2026-04-03", base_symbol="S01", size=99)]
    fills += [make_fill(21, "b", "2026-05-03", base_symbol="S11", size=2)]
    leaderboard = values(
        report("coin_leaderboard", fills=fills),
        "rank",
        "base_symbol",
        "total_volume_usd",
        "unique_traders",
    )
    assert (leaderboard[0], leaderboard[-1]) == ((1, "S11", 130, 2), (10, "S03", 30, 1))
    series = values(report("top_coin_series", fills=fills), "rank", "total_volume_usd")
    assert series == [(1, 20), (1, 110), (2, 120), (3, 100), (4, 90), (5, 80)]


def test_new_traders_are_segmented_relative_to_all_traders(report):
    start_dates = ("2026-03-02", "2026-04-06")
    fills = [
        make_fill(n, f"t{n}", start_dates[n % 2], size=n, realized_pnl=n - 11)
        for n in range(1, 101)
    ]
    tiers = values(
        report("traders_by_volume_tier", fills=fills), "tier_order", "trader_count"
    )
    assert tiers == [(1, 25), (2, 20), (3, 4), (4, 1)]
    cohorts = values(
        report("traders_by_pnl_cohort", fills=fills), "pnl_cohort", "trader_count"
    )
    assert cohorts == [("-1k to 0", 5), ("0 to 1k", 45)]


def test_retention_curve_weights_cohorts_equally(report):
    wallets_by_week = {
        "2026-03-30": "o",
        "2026-04-06": "abcd",
        "2026-04-13": "aeo",
        "2026-04-20": "e",
    }
    fills = [
        make_fill(n, wallet, week)
        for n, week in enumerate(wallets_by_week)
        for wallet in wallets_by_week[week]
    ]
    curve = report("retention_curve", fills=fills)
    assert values(curve, *curve.columns) == [(0, 2, 1), (1, 2, 0.625)]


def test_mark_to_market_spans_day_without_timestamped_snapshot(report):
    positions = [
        position(
            "a",
            "2026-04-06",
            make_snapshot_file_name("2026-04-06 12:00"),
            notional=12.0,
        ),
        position("a", "2026-04-07", "latest.parquet", notional=99.0),
        position(
            "a",
            "2026-04-08",
            make_snapshot_file_name("2026-04-08 01:00"),
            notional=99.0,
        ),
        position(
            "a",
            "2026-04-08",
            make_snapshot_file_name("2026-04-08 12:00"),
            size=-1.0,
            notional=3.0,
        ),
    ]
    timestamps = [
        "2026-04-06 12:00",
        "2026-04-07 12:00",
        "2026-04-08 12:00",
        "2026-04-08 12:00:00.001",
    ]
    fills = [
        make_fill(n, "a", timestamp, realized_pnl=10**n, fee=1)
        for n, timestamp in enumerate(timestamps)
    ]
    pnl = report("mark_to_market_pnl", fills=fills * 2, perp_snapshots=positions)
    assert values(pnl, *pnl.columns) == [(day("2026-04-08"), "a", 110, 2, 2, 7, 113)]


def test_spot_valuation_uses_latest_usd_price_strictly_before_snapshot(report):
    spot_fields = {"asset_class": "spot", "base_symbol": "T"}
    candles = [
        candle("2020-01-01", coin="@2", close=99, **spot_fields),
        candle("2020-01-01", coin="@1", close=3, **spot_fields),
        candle("2026-04-05", coin="@3", close=99, quote_symbol="AAA", **spot_fields),
        candle("2026-04-06 12:00", coin="@1", close=99, **spot_fields),
    ]
    balances = [
        make_balance(
            "a", token, 2.0, file_name=make_snapshot_file_name("2026-04-06 12:00")
        )
        for token in ("T", "QUSB", "unlisted")
    ]
    portfolio = report("spot_portfolio_value", candles=candles, spot_snapshots=balances)
    assert values(portfolio, *portfolio.columns[3:]) == [(3, 1, 8, 2, 8, 1)]
