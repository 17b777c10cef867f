"""Test market reports against hand-calculated results."""

import pytest

from tests.compare import assert_tables_equal
from tests.rows import (
    parse_utc,
    make_order_book,
    candle,
    day,
    make_fill,
    make_df,
    make_trade,
    values,
    write_tables,
)
from tradelake.functions.utc import HOUR, MINUTE, WEEK
from tradelake.markets import books, candles, fills, queries
from tradelake.sources.reader import read_dataset


def test_two_sided_volume_is_twice_one_sided_volume(spark):
    fills_df = make_df(spark, "fills", make_trade(1, "a", "b", price=10, size=2))
    assert values(fills.market_volume(fills_df), "volume_usd", "trades") == [(40, 2)]
    assert values(
        fills.one_sided_volume(fills_df), "taker_volume_usd", "halved_volume_usd"
    ) == [(20, 20)]


def test_tape_filters_by_market_and_date(spark, tmp_path):
    rows = [
        make_fill(9, "a", "2026-04-06 01:00"),
        make_fill(1, "a"),
        make_fill(2, "a", "2026-04-05"),
        make_fill(3, "a", coin="aaa"),
    ]
    tape = queries.fill_tape(
        spark, write_tables(tmp_path, fills=rows), "AAA", day("2026-04-06")
    )
    assert values(tape, "tape_position", "trade_id") == [(1, 9), (2, 1)]


def test_tape_drops_only_exact_duplicates_and_sorts_nulls_first(spark):
    same_key_rows = [
        make_fill(1, "a"),
        make_fill(1, "a", price=11),
        make_fill(1, "a", builder=""),
        make_fill(1, "a", "2026-04-07"),
    ]
    null_key_rows = [
        make_fill(None, "a"),
        make_fill(1, None),
        make_fill(2, "a", timestamp=None),
        make_fill(3, "a", coin=None),
    ]
    fills_df = make_df(spark, "fills", (same_key_rows + null_key_rows) * 2).repartition(
        3
    )
    tape = fills.fill_tape(fills_df)
    assert_tables_equal(tape.drop("tape_position"), fills_df.distinct())
    assert values(tape, "coin", "tape_position", "trade_id", "address") == [
        ("AAA", 1, 2, "a"),
        ("AAA", 2, None, "a"),
        ("AAA", 3, 1, None),
        *(("AAA", position, 1, "a") for position in range(4, 8)),
        (None, 1, 3, "a"),
    ]


def test_tape_is_empty_for_empty_input(spark):
    assert fills.fill_tape(make_df(spark, "fills", [])).isEmpty()


def test_range_end_is_exclusive_for_candles_and_inclusive_for_quotes(spark, tmp_path):
    times = ["2026-04-06 00:00", "2026-04-06 00:01", "2026-04-06 00:02"]
    source = write_tables(
        tmp_path,
        candles=list(map(candle, times)),
        order_books=[make_order_book(t, [("1.10", "1")], []) for t in times],
    )
    start = parse_utc(times[0])
    end = parse_utc(times[1])
    assert values(
        queries.candles_between(spark, source, start, end, "AAA"), "timestamp"
    ) == [start]
    assert (
        values(
            queries.best_quotes_between(spark, source, start, end, "AAA"), "best_bid"
        )
        == ["1.10"] * 2
    )


def test_resampling_uses_timestamp_order_not_row_order(spark):
    bars = [
        candle("2026-04-06 12:00:59", open=12, close=13),
        candle("2026-04-06 12:00:00", open=10, close=11),
    ]
    assert values(
        candles.resample_candles(make_df(spark, "candles", bars), MINUTE),
        "open",
        "close",
    ) == [(10, 13)]


def test_rollups_match_direct_resampling(spark, awkward_tables, tmp_path):
    candles_df = read_dataset(spark, awkward_tables, "candles")
    intervals = {"1w": WEEK, "7m": 7 * MINUTE, "2m": 2 * MINUTE, "1h": HOUR}
    for name, rollup_df in candles.publish_rollups(
        candles_df, str(tmp_path), intervals
    ).items():
        assert_tables_equal(
            rollup_df,
            candles.resample_candles(
                candles.deduplicate_bars(candles_df), intervals[name]
            ),
        )


def test_depth_sums_levels_within_bps_of_mid_price(spark):
    bids = [("999.5", "2"), ("998", "1")]
    asks = [("1000.5", "4"), ("1002", "1")]
    books_df = make_df(
        spark, "order_books", [make_order_book("2026-04-06", bids, asks)]
    )
    assert values(
        books.book_depth(books_df, 10), "mid", "bid_10bps_usd", "ask_10bps_usd"
    ) == [(1000, 1999, 4002)]
    assert values(books.book_depth(books_df, 25), "bid_25bps_usd", "ask_25bps_usd") == [
        (2997, 5004)
    ]


def test_order_book_with_an_empty_side(spark):
    books_df = make_df(
        spark, "order_books", [make_order_book("2026-04-06", [], [("10", "1")])]
    )
    assert values(
        books.book_depth(books_df, 10), "mid", "bid_10bps_usd", "ask_10bps_usd"
    ) == [(None, None, 0)]
    assert values(books.book_levels(books_df), "side", "level", "px") == [
        ("asks", 1, "10"),
        ("bids", None, None),
    ]


def test_sweep_partially_consumes_last_level(spark):
    books_df = make_df(
        spark,
        "order_books",
        [make_order_book("2026-04-06", [("6", "1")], [("10", "2"), ("20", "5")])],
    )
    buy, sell = values(
        books.book_sweep_cost(books_df, [60]), "side", "fillable_books", "avg_cost_bps"
    )
    assert buy == ("buy", 1, pytest.approx(10_000 * (15 / 8 - 1)))
    assert sell == ("sell", 0, None)


def test_order_equal_to_book_depth_is_fillable_despite_float_rounding(spark):
    books_df = make_df(
        spark,
        "order_books",
        [make_order_book("2026-04-06", [("0.1", "9.9999999999")], [("0.1", "1")] * 10)],
    )
    assert values(books.book_sweep_cost(books_df, [1]), "side", "fillable_books") == [
        ("buy", 1),
        ("sell", 0),
    ]
