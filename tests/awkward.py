"""Generators for small synthetic tables with a high proportion of edge cases.

The tables satisfy only the raw data's key and nullability constraints. They include ties, boundary
timestamps, trades with any number of sides, amounts using all ten decimal places and non-numeric prices.
"""

from datetime import datetime, timedelta
from itertools import product
from pathlib import Path
from random import Random

from tests.rows import (
    parse_utc,
    make_order_book,
    candle,
    make_fill,
    position,
    make_trade,
    write_tables,
)

# Dates on both sides of the reports' default range limits, a DST transition, and week and month boundaries.
DAYS = (
    "03-02 03-04 03-05 03-08 03-14 03-15 03-20 03-21 03-22 03-23 03-29 03-31 04-01 04-02 04-03 04-04 04-05 "
    "04-07 04-08 04-12 04-13 04-19 04-20 04-28 04-29 05-02 05-03 05-04"
).split()
OFFSETS_MS = (
    0,
    0,
    1,
    999,
    5_000,
    60_000,
    60_001,
    120_000,
    120_001,
    299_999,
    300_000,
    2_100_000,
    2_100_001,
    86_399_999,
)
WALLETS = ("0xa", "0xA", "0xb", "0xc", "0xd", "0xé", "", " 0xa")
MARKETS = (
    {"coin": "AAA", "dex": "core", "asset_class": "perp", "base_symbol": "AAA"},
    {"coin": "east:AAA", "dex": "east", "asset_class": "perp", "base_symbol": "AAA"},
    {"coin": "west:b月+", "dex": "west", "asset_class": "perp", "base_symbol": "b月+"},
    {"coin": "AAA/QUSA", "dex": "core", "asset_class": "spot", "base_symbol": "AAA"},
)
PRICES = ("10", "10.5", "9.9999999999", "1234.5678912345", "0.0000000007")
SIZES = ("1", "1", "2", "0.5", "0.1234567891", "0", "20000000.0000000001")
PNL_VALUES = ("0", "0", "0.1", "0.2", "-0.3", "100", "-100", "1000", "-1000", "-10000")
BOOK_LEVEL_STRINGS = (
    "10",
    "10.00",
    "10.005",
    "9.995",
    "11",
    "1e1",
    "100",
    "2500",
    "0.1",
)
INVALID_LEVEL_STRINGS = ("0", "-1", "", "n/a", "NaN", "inf", "1f", None)


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    """Write all raw tables to ``output_dir`` and return its path."""
    rng = Random(seed)
    fills = _generate_fills(rng)
    snapshot_files = _generate_snapshot_files(rng)
    return write_tables(
        output_dir,
        fills=_shuffle_with_duplicates(rng, fills),
        fill_revisions=_shuffle_with_duplicates(rng, _generate_revisions(rng, fills)),
        candles=_shuffle_with_duplicates(rng, _generate_candles(rng)),
        order_books=_shuffle_with_duplicates(rng, _generate_order_books(rng)),
        perp_snapshots=_generate_positions(rng, snapshot_files),
        spot_snapshots=_generate_balances(rng, snapshot_files),
        account_values=_generate_accounts(rng, snapshot_files),
    )


def _generate_timestamps() -> list[datetime]:
    return [
        parse_utc(f"2026-{day}") + timedelta(milliseconds=millis)
        for day, millis in product(DAYS, OFFSETS_MS)
    ]


def _shuffle_with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    return rng.sample(rows, len(rows))


def _generate_fills(rng: Random) -> list[dict]:
    choice = rng.choice
    timestamps = _generate_timestamps()
    rows = []
    for trade_id in range(900):
        trade_fields = {
            "price": choice(PRICES),
            "size": choice(SIZES),
            **choice(MARKETS),
        }
        trade_ts = choice(timestamps)
        wallets = rng.sample(
            (*WALLETS, f"0x{rng.randrange(300):03}"), choice((1, 2, 2, 2, 2, 2, 3, 5))
        )
        for index, wallet in enumerate(wallets):
            fill_ts = choice([trade_ts] * 20 + [choice(timestamps)])
            fill_fields = {
                "side": choice(
                    [("buy", "sell")[(index + trade_id) % 2]] * 12 + ["buy", "SELL"]
                ),
                "crossed": choice([index % 2 == 0] * 12 + [True, False]),
                "base_symbol": choice([trade_fields["base_symbol"]] * 5 + [None]),
                "direction": choice(("Open Long", "Auto-Deleveraging", "open long")),
                "realized_pnl": choice(PNL_VALUES),
                "fee": choice(("0", "0.1", "-0.0000000001")),
                "start_position": choice((0, 0, 1, -1, 2)),
                "is_liquidation": choice((True, False, False, None)),
                "builder": choice((None, None, "front", "")),
                "builder_fee": choice((None, "0.01")),
                "deployer_fee": choice((None, "0.02")),
                "priority_gas": choice((None, "0.03")),
                "twap_id": choice((None, None, fill_ts.toordinal(), 1)),
                "order_id": trade_id // 40,
                "date": fill_ts.date()
                + timedelta(days=choice([0] * 8 + [1, 3, 40, -1])),
            }
            rows.append(
                make_fill(trade_id, wallet, fill_ts, **trade_fields | fill_fields)
            )
    ring_edges = [(f"0xring{n}", f"0xring{n + 1}") for n in range(4)] * 3
    for i, (wallet_a, wallet_b) in enumerate(ring_edges):
        rows += make_trade(1000 + i, wallet_a, wallet_b) + make_trade(
            2000 + i, wallet_b, wallet_a
        )
    return rows


def _generate_revisions(rng: Random, fills: list[dict]) -> list[dict]:
    overrides = [
        {name: None} for name in ("trade_id", "address", "timestamp", "price", "coin")
    ]
    overrides += [
        {},
        {"price": "-1"},
        {"trade_id": 5000},
        {"timestamp": parse_utc("2026-02-01")},
        {"side": " sell"},
    ]
    return [
        rng.choice(fills[:60]) | rng.choice(overrides) | {"revision_id": i}
        for i in range(150)
    ]


def _generate_candles(rng: Random) -> list[dict]:
    candle_times = sorted({ts.replace(microsecond=0) for ts in _generate_timestamps()})
    return [
        candle(
            candle_time,
            **market,
            **{
                name: rng.choice((*PRICES, "0"))
                for name in ("open", "high", "low", "close", "volume_quote")
            },
            volume=rng.choice(SIZES),
            date=candle_time.date() + timedelta(days=rng.choice((0, 0, 0, 1))),
        )
        for market, candle_time in product(MARKETS, candle_times)
        if rng.random() < 0.6
    ]


def _generate_order_books(rng: Random) -> list[dict]:
    def generate_levels() -> list[tuple]:
        candidates = BOOK_LEVEL_STRINGS * 8 + INVALID_LEVEL_STRINGS
        return [
            (rng.choice(candidates), rng.choice(candidates))
            for _ in range(rng.choice((0, 1, 1, 2, 3, 4)))
        ]

    return [
        make_order_book(
            ts,
            generate_levels(),
            generate_levels(),
            dex=market["dex"],
            file_name=market["coin"].split(":")[-1].replace("/", "%2F") + ".parquet",
            date=ts.date() + timedelta(days=rng.choice((0, 0, 0, 1))),
        )
        for market, ts in product(MARKETS, sorted(set(_generate_timestamps())))
        if rng.random() < 0.3
    ]


def _generate_snapshot_files(rng: Random) -> list[dict]:
    files = []
    for day in DAYS:
        day_start = parse_utc(f"2026-{day}")
        early, late = (
            round(day_start.timestamp() * 1000) + millis
            for millis in (60_000, 86_399_999)
        )
        stems = (
            f"99_{early}",
            f"100_{early}",
            f"101_{late}",
            "latest",
            f"{'9' * 20}_{'9' * 20}",
            f"7_{'9' * 18}",
        )
        files += [
            {"date": day_start.date(), "file_name": f"{stem}.parquet"}
            for stem in rng.sample(stems, 2)
        ]
    return files


def _generate_positions(rng: Random, snapshot_files: list[dict]) -> list[dict]:
    choice = rng.choice
    return [
        position(
            wallet,
            market=market["coin"],
            size=choice((1.0, 1.0, 1.0, -1.0, 2.0, 0.0)),
            notional=choice((10.0, 10.0, -10.0, 0.0)),
            liquidation_price=choice((None, 9.9, 9.5, 10.1, 11.0, 0.0)),
            leverage=choice((3, 3, 3, 0, 50, 51)),
            leverage_type=choice(("cross", "isolated", "Cross")),
            account_mode=choice((None, "standard", "other")),
            account_value=choice((100.0, 0.0, -5.0)),
            **file,
        )
        for file, wallet, market in product(
            snapshot_files, (*WALLETS, "0xidle"), MARKETS[:3]
        )
        if rng.random() < 0.5
    ]


def _generate_balances(rng: Random, snapshot_files: list[dict]) -> list[dict]:
    return [
        {
            "user": f"0x{user_index:03}",
            "token": token,
            "balance": rng.choice((1e-9, 1.0, 2.0)),
            "entry_value": 1.5,
        }
        | file
        for file, user_index, token in product(
            snapshot_files[10:-2], range(25), ("QUSA", "qusa")
        )
        if rng.random() < 0.9
    ]


def _generate_accounts(rng: Random, snapshot_files: list[dict]) -> list[dict]:
    amount_columns = ("account_value", "total_long_notional", "total_short_notional")
    return [
        {"user": wallet, "dex": dex, "collateral_token": "QUSA", **file}
        | {
            name: rng.choice((0.0, 0.0, 10.0, 10.01, 10.02, -10.0))
            for name in amount_columns
        }
        for file, wallet, dex in product(
            snapshot_files, WALLETS, ("core", "east", "west")
        )
        if rng.random() < 0.9
    ]
