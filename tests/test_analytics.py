"""Test the analytics reports against hand-computed results or simple reference implementations."""

from collections import deque
from random import Random

import pytest

from tests.rows import (
    parse_utc,
    make_order_book,
    candle,
    day,
    make_fill,
    make_df,
    position,
    make_trade,
    values,
)
from tradelake.analytics import (
    execution,
    flows,
    growth,
    holdings,
    liquidations,
    network,
    performance,
    structure,
)
from tradelake.functions.utc import MINUTE


def test_fifo_pnl_matches_queue_based_reference(spark):
    rng = Random(5)
    fills = [
        make_fill(
            trade_id,
            "a",
            parse_utc("2026-04-06") + trade_id // 2 * MINUTE,
            side=rng.choice(["buy", "sell"]),
            size=rng.randint(1, 9),
            price=rng.randint(90, 110),
        )
        for trade_id in range(80)
    ]
    open_units, pnl, hold_seconds = deque(), 0, []
    for unit in (row for row in fills for _ in range(row["size"])):
        if open_units and open_units[0]["side"] != unit["side"]:
            opening_unit = open_units.popleft()
            pnl += (unit["price"] - opening_unit["price"]) * (
                1 if unit["side"] == "sell" else -1
            )
            hold_seconds.append(
                (unit["timestamp"] - opening_unit["timestamp"]).total_seconds()
            )
        else:
            open_units.append(unit)
    result_df = performance.fifo_realized_pnl(make_df(spark, "fills", fills))
    expected = (
        len(hold_seconds),
        pnl,
        pytest.approx(sum(hold_seconds) / len(hold_seconds)),
    )
    assert values(result_df, "matched_size", "fifo_pnl", "avg_hold_seconds") == [
        expected
    ]


def test_position_flip_does_not_end_round_trip(spark):
    steps = [
        (3, "sell", 3),
        (0, "buy", 1),
        (1, "sell", 3),
        (-2, "buy", 2),
        (0, "buy", 1),
    ]
    fills = [
        make_fill(n, "a", start_position=start, side=side, size=size)
        for n, (start, side, size) in enumerate(steps)
    ]
    round_trips_df = performance.position_round_trips(make_df(spark, "fills", fills))
    assert values(round_trips_df, "trip_number", "fill_count", "closed") == [
        (1, 1, True),
        (2, 3, True),
        (3, 1, False),
    ]


def test_drawdown_starts_from_zero_and_losing_streak_spans_inactive_days(spark):
    net_pnl_by_day = {1: -4, 9: -1, 10: 7, 11: -5, 12: 0}
    fills = [
        make_fill(n, "a", f"2026-04-{n:02}", realized_pnl=net_pnl + 1, fee=1)
        for n, net_pnl in net_pnl_by_day.items()
    ]
    result_df = performance.trader_drawdown(make_df(spark, "fills", fills))
    assert values(
        result_df, "net_pnl", "max_drawdown", "trough_date", "losing_streak"
    ) == [(-3, 5, day("2026-04-09"), 2)]


def test_position_flip_is_split_into_close_and_open(spark):
    result_df = flows.position_flows(
        make_df(
            spark,
            "fills",
            [make_fill(1, "a", start_position=1, side="sell", size=3)] * 2,
        )
    )
    assert values(
        result_df, "longs_opened_usd", "longs_closed_usd", "shorts_opened_usd"
    ) == [(0, 10, 20)]


def test_base_asset_fee_is_valued_at_fill_price(spark):
    fills_df = make_df(
        spark,
        "fills",
        [make_fill(1, "a", fee="0.3", fee_token="AAA"), make_fill(1, "b", fee=-1)],
    )
    assert values(
        flows.fee_revenue(fills_df), "fees_usd", "rebates_usd", "net_fee_bps"
    ) == [(3, 1, 1000)]


def test_stablecoin_fee_is_valued_at_par_and_unknown_token_fee_is_unvalued(spark):
    overrides = {"price": 60_000, "quote_symbol": "QUSB", "fee": 2}
    fills_df = make_df(
        spark,
        "fills",
        [
            make_fill(1, "a", **overrides),
            make_fill(2, "a", fee_token="ZZZ", **overrides),
        ],
    )
    assert values(flows.fee_revenue(fills_df), "fees_usd", "unvalued_fees") == [(2, 1)]


def test_funding_spans_missing_days_and_counts_flips_and_resets_as_unmeasured(spark):
    states_by_day = {
        1: (1.0, 10, -1),
        2: (2.0, 11, -3),
        3: (-1.0, 11, 0),
        5: (-1.0, 11, 4),
        6: (-1.0, 11, 0),
        7: (-1.0, 9, 1),
    }
    snapshots = [
        position(
            "a",
            f"2026-04-0{n}",
            size=size,
            entry_price=entry_price,
            funding_pnl=funding_pnl,
        )
        for n, (size, entry_price, funding_pnl) in states_by_day.items()
    ]
    result_df = flows.funding_flows(make_df(spark, "perp_snapshots", snapshots))
    actual = values(
        result_df,
        "snapshot_date",
        "days_spanned",
        "unmeasured_positions",
        "funding_usd",
        "funding_bps",
    )
    unmeasured = (1, None, None)
    assert [row[1:] for row in actual] == [
        (None, *unmeasured),
        (1, 0, -2, -2000),
        (1, *unmeasured),
        (2, 0, 4, 2000),
        (1, *unmeasured),
        (1, *unmeasured),
    ]


def test_trader_churns_in_empty_week_and_is_then_resurrected(spark):
    weekly_df = growth.growth_accounting(
        make_df(
            spark,
            "fills",
            [make_fill(1, "a", "2026-04-06"), make_fill(2, "a", "2026-04-20")],
        )
    )
    counts = [
        row[1:]
        for row in values(
            weekly_df, "week", "new_traders", "churned_traders", "resurrected_traders"
        )
    ]
    assert counts == [(1, 0, 0), (0, 1, 0), (0, 0, 1)]


def test_trader_leaves_seven_day_window_on_eighth_day(spark):
    fills_df = make_df(
        spark,
        "fills",
        [make_fill(1, "a", "2026-04-01"), make_fill(2, "b", "2026-04-09")],
    )
    counts = [
        count
        for _, count in values(
            growth.rolling_active_traders(fills_df), "trade_date", "active_7d"
        )
    ]
    assert counts == [1, 1, 1, 1, 1, 1, 1, 0, 1]


def test_position_versions_span_days_without_snapshots(spark):
    sizes_by_day = {1: 1.0, 3: 1.0, 4: 2.0, 6: 2.0}
    snapshots = [
        position("a", f"2026-04-0{n}", size=size) for n, size in sizes_by_day.items()
    ] + [position("b", "2026-04-05")]
    history_df = holdings.position_history(
        make_df(spark, "perp_snapshots", snapshots)
    ).filter("trader = 'a'")
    assert values(history_df, "valid_from", "valid_to", "starts_as", "ends_as") == [
        (day("2026-04-01"), day("2026-04-04"), "opened", "changed"),
        (day("2026-04-04"), day("2026-04-05"), "changed", "closed"),
        (day("2026-04-06"), None, "opened", "current"),
    ]


def test_slippage_never_falls_back_to_older_order_book(spark):
    valid_sides = ([("8", "1")], [("10", "1")])
    books = [
        make_order_book("2026-04-06 12:00", *valid_sides),
        make_order_book("2026-04-06 12:03", *valid_sides),
        make_order_book("2026-04-06 12:04", [], valid_sides[1]),
    ]
    times = ["11:59:59", "12:02:00", "12:02:00.001", "12:04:01"]
    fills = [
        make_fill(trade_id, "a", f"2026-04-06 {time}")
        for trade_id, time in enumerate(times)
    ]
    result_df = execution.taker_slippage(
        make_df(spark, "fills", fills), make_df(spark, "order_books", books)
    )
    assert values(result_df, "taker_fills", "quoted_fills", "slippage_usd") == [
        (4, 1, 1)
    ]


def test_markout_excludes_candle_containing_the_fill(spark):
    fills_df = make_df(
        spark, "fills", make_trade(1, "taker", "maker", "2026-04-06 12:00", size=2)
    )
    candles_df = make_df(
        spark,
        "candles",
        [candle("2026-04-06 12:00", close=99), candle("2026-04-06 12:01", close=11)],
    )
    result_df = execution.maker_markouts(fills_df, candles_df)
    assert values(result_df, "horizon_seconds", "markout_usd") == [
        (5, None),
        (60, -2),
        (300, -2),
    ]


def test_cascade_spans_midnight_and_ends_when_max_gap_is_exceeded(spark):
    times = ["2026-04-06 23:59:30", "2026-04-07 00:00:30", "2026-04-07 00:01:30.001"]
    fills_df = make_df(
        spark,
        "fills",
        [
            make_fill(n, "a", timestamp, is_liquidation=True)
            for n, timestamp in enumerate(times)
        ],
    )
    assert values(
        liquidations.liquidation_cascades(fills_df),
        "started_at",
        "fill_count",
        "traders",
    ) == [
        (parse_utc(times[0]), 2, 1),
        (parse_utc(times[2]), 1, 1),
    ]


def test_single_trader_has_full_market_share(spark):
    result_df = structure.market_concentration(
        make_df(spark, "fills", [make_fill(1, "a"), make_fill(2, "no volume", size=0)])
    )
    assert values(
        result_df, "traders", "top_1_share", "top_10_share", "hhi", "gini"
    ) == [(1, 1, 1, 1, 0)]


def test_correlation_is_null_for_constant_price_market(spark):
    candles = [candle(f"2026-04-0{n}", coin="A", close=5) for n in range(1, 5)]
    candles += [candle(f"2026-04-0{n}", coin="B", close=n) for n in range(1, 5)]
    result_df = structure.return_correlation(make_df(spark, "candles", candles))
    assert values(result_df, "days", "volatility_a", "correlation") == [(3, 0, None)]


@pytest.mark.parametrize(
    ("other_fills", "ring"), [(24, ["a", "b", "c"]), (25, ["a", "b"])]
)
def test_wash_trading_counterparty_requires_20_percent_of_wallet_fills(
    spark, other_fills, ring
):
    buyer_seller_pairs = ["ab", "ba", "bc", "cb"] * 3
    fills = [
        fill
        for trade_id, pair in enumerate(buyer_seller_pairs)
        for fill in make_trade(trade_id, *pair)
    ]
    fills += [make_fill(100 + n, "c") for n in range(other_fills)]
    rings_df = network.wash_trading_rings(make_df(spark, "fills", fills))
    assert values(rings_df, "trader", "ring_id", "ring_size") == [
        (wallet, "a", len(ring)) for wallet in ring
    ]
