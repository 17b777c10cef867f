"""Test against a production-like lake with current dates, unsigned IDs and a non-default native venue name."""

from datetime import UTC, datetime

import pyarrow as pa
import pytest

from tests.rows import (
    make_arrow_table,
    make_order_book,
    position,
    make_trade,
    values,
    write_parquet_file,
)
from tradelake.analytics.queries import taker_slippage
from tradelake.cli import main
from tradelake.functions.utc import DAY
from tradelake.metrics.queries import coin_leaderboard
from tradelake.plans import nightly
from tradelake.plans.warehouse import Warehouse
from tradelake.sources.catalog import Source
from tradelake.sources.reader import read_dataset
from tradelake.streaming.jobs import stream_trade_matching
from tradelake.streaming.runner import read_fills_stream

MAX_ID = 2**64 - 1


@pytest.fixture(scope="module")
def lake(tmp_path_factory):
    root = tmp_path_factory.mktemp("live")
    now = datetime.now(UTC).replace(microsecond=0)
    old_fills, new_fills = (
        make_arrow_table("fills", make_trade(1, "a", "b", timestamp, dex="home"))
        for timestamp in (now - 40 * DAY, now)
    )
    new_fills = new_fills.set_column(
        new_fills.schema.get_field_index("trade_id"),
        "trade_id",
        pa.array([MAX_ID] * 2, pa.uint64()),
    )
    write_parquet_file(
        root / f"global/fills/raw/date={now.date() - 40 * DAY}/fills.parquet",
        old_fills[:1],
        ("date",),
    )
    write_parquet_file(
        root / f"global/fills/raw/date={now.date()}/fills.parquet", new_fills, ("date",)
    )
    order_books = make_arrow_table(
        "order_books", [make_order_book(now, [("8", "1")], [("10", "1")])]
    )
    books_folder = root / f"by_dex/home/orderbook/1m/perps/date={now.date()}"
    write_parquet_file(
        books_folder / "AAA.parquet", order_books, ("dex", "date", "file_name")
    )
    positions = make_arrow_table("perp_snapshots", [position("a")])
    write_parquet_file(
        root / f"global/snapshots/perp/all/date={now.date() - 5 * DAY}/1_1.parquet",
        positions,
        ("date", "file_name"),
    )
    return Source(str(root), native_dex="home")


def test_reports_handle_current_dates_and_unsigned_ids_by_default(spark, lake):
    assert values(read_dataset(spark, lake, "fills"), "trade_id") == [1, MAX_ID, MAX_ID]
    assert values(coin_leaderboard(spark, lake), "total_volume_usd") == [20]


def test_native_markets_match_their_order_books_and_venue(spark, lake):
    assert values(taker_slippage(spark, lake), "quoted_fills", "slippage_usd") == [
        (0, None),
        (1, 1),
    ]
    assert (
        read_dataset(
            spark, Source(lake.root, ["home"], native_dex="home"), "perp_snapshots"
        ).count()
        == 1
    )


def test_stream_preserves_unsigned_ids(spark, lake, tmp_path):
    trades = stream_trade_matching(
        read_fills_stream(spark, f"{lake.root}/global/fills/raw", 1), str(tmp_path)
    )
    assert values(trades, "trade_id", "maker") == [(1, None), (MAX_ID, "b")]


def test_nightly_completes_but_exits_nonzero_on_stale_source(
    spark, lake, tmp_path, capsys
):
    for _ in range(2):
        assert main(["nightly", lake.root, str(tmp_path), "--native-dex", "home"]) == 1
    warehouse = Warehouse(spark, str(tmp_path))
    freshness = nightly.get_report_table(warehouse, nightly.FRESHNESS_PATH).read()
    headlines = nightly.get_report_table(warehouse, nightly.HEADLINES_PATH).read()
    assert values(freshness, "source", "status") == [
        ("fills", "pass"),
        ("perp_snapshots", "error"),
    ]
    assert values(
        headlines.filter("measure = 'unique_traders'"),
        "current_value",
        "previous_value",
    ) == [(2, 1)]
    assert warehouse.read("stage_fills").count() == 2
    assert main(["backfill", lake.root, str(tmp_path)]) == 0
    assert warehouse.read("stage_fills").count() == 3
    assert main(["superseded", str(tmp_path)]) == 0
    assert "trader_summary/load=v1-" in capsys.readouterr().out
