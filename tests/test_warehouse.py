"""Test incremental loads, merges and warehouse refreshes, including recovery from interrupted runs."""

import pytest

from tests.compare import assert_tables_equal
from tests.rows import (
    day,
    make_fill,
    make_df,
    position,
    make_trade,
    values,
    write_tables,
)
from tradelake.plans.loads import backfill_fills, load_fills
from tradelake.plans.revisions import apply_revisions, build_base_fills
from tradelake.plans.warehouse import TABLES, backfill, refresh
from tradelake.sources.catalog import Source
from tradelake.sources.table import Table

AS_OF = day("2026-04-30")


@pytest.fixture
def staged(spark, tmp_path):
    return Table(spark, str(tmp_path / "staged"), "trade_date")


def test_initial_load_filters_by_partition_date_without_upper_bound(staged, tmp_path):
    fills = [
        make_fill(1, "too old", "2026-03-30"),
        make_fill(2, "on the cutoff", "2026-03-31"),
        make_fill(3, "late", "2026-03-29", date=day("2026-04-01")),
        make_fill(4, "ahead", "2026-05-01"),
        make_fill(5, "spot", asset_class="spot"),
    ]
    load_fills(write_tables(tmp_path, fills=fills), staged, AS_OF)
    assert values(staged.read(), "trade_id") == [2, 3, 4]


def test_incremental_load_includes_only_fills_after_high_watermark(staged, tmp_path):
    initial_fills = [make_fill(1, "a", "2026-04-06 12:00")]
    load_fills(write_tables(tmp_path / "first", fills=initial_fills), staged, AS_OF)
    timestamps = [
        "2026-04-06 11:59:59.999",
        "2026-04-06 12:00",
        "2026-04-06 12:00:00.001",
    ]
    updated_source = write_tables(
        tmp_path / "later",
        fills=initial_fills
        + [make_fill(n, "a", ts) for n, ts in enumerate(timestamps, 2)],
    )
    for _ in range(2):
        load_fills(updated_source, staged, day("2027-01-01"))
        assert values(staged.read(), "trade_id") == [1, 4]
    load_fills(updated_source, staged, AS_OF, full_refresh=True)
    assert values(staged.read(), "trade_id") == [1, 2, 3, 4]


def test_redelivered_fill_replaces_only_matching_trade_side(staged, tmp_path):
    load_fills(
        write_tables(tmp_path / "first", fills=make_trade(1, "a", "b")), staged, AS_OF
    )
    load_fills(
        write_tables(
            tmp_path / "later", fills=[make_fill(1, "a", "2026-04-07", price=11)]
        ),
        staged,
        AS_OF,
    )
    assert values(staged.read(), "trader", "price") == [("a", 11), ("b", 10)]


def test_high_watermark_ignores_null_timestamps(staged, tmp_path):
    load_fills(
        write_tables(
            tmp_path / "first",
            fills=[make_fill(1, "a"), make_fill(2, "a", timestamp=None)],
        ),
        staged,
        AS_OF,
    )
    load_fills(
        write_tables(tmp_path / "later", fills=[make_fill(3, "a", "2026-04-07")]),
        staged,
        AS_OF,
    )
    assert values(staged.read(), "trade_id") == [1, 2, 3]


def test_empty_table_triggers_initial_load(staged, tmp_path):
    load_fills(write_tables(tmp_path / "nothing"), staged, AS_OF)
    load_fills(
        write_tables(
            tmp_path / "later",
            fills=[make_fill(1, "a"), make_fill(2, "a", "2025-01-01")],
        ),
        staged,
        AS_OF,
    )
    assert values(staged.read(), "trade_id") == [1]


@pytest.fixture
def quarantine(spark, tmp_path):
    return Table(spark, str(tmp_path / "quarantine"), "date")


@pytest.mark.parametrize("moves", [0, 1])
def test_apply_revisions_is_idempotent_after_interruption(
    spark, staged, quarantine, interrupt, moves
):
    staged.replace(build_base_fills(make_df(spark, "fills", make_trade(1, "a", "b"))))
    revisions = make_df(
        spark,
        "fill_revisions",
        [
            make_fill(1, "a", "2026-04-01", revision_id=2, price=None),
            make_fill(1, "a", revision_id=1, price=11),
            make_fill(2, "c", revision_id=3),
            *[make_fill(1, None, revision_id=4, timestamp=None)] * 2,
        ],
    )
    interrupt(moves)
    with pytest.raises(InterruptedError):
        apply_revisions(revisions, staged, quarantine)
    for _ in range(2):
        apply_revisions(revisions, staged, quarantine)
        merged = values(staged.read(), "trader", "volume_usd", "revision_id")
        assert merged == [("a", None, 2), ("b", 10, None), ("c", 10, 3)]
        assert values(quarantine.read(), "revision_id", "reason") == [
            (4, "null address, null timestamp")
        ]


def test_stale_revision_in_later_batch_is_ignored(spark, staged, quarantine):
    staged.replace(build_base_fills(make_df(spark, "fills", [make_fill(1, "a")])))
    for revision_id in (5, 4):
        revision = make_fill(1, "a", revision_id=revision_id, price=revision_id)
        apply_revisions(
            make_df(spark, "fill_revisions", [revision]), staged, quarantine
        )
    assert values(staged.read(), "price") == [5]


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    fills = [
        *make_trade(1, "a", "b", "2026-03-10"),
        *make_trade(2, "a", "c", "2026-04-20", realized_pnl=5),
    ]
    snapshots = [
        position("a", "2026-03-10"),
        position("c", "2026-04-20", size=-1.0, notional=-30.0),
    ]
    return Source(
        write_tables(
            tmp_path_factory.mktemp("source"), fills=fills, perp_snapshots=snapshots
        )
    )


def run_initial_refresh(spark, source, root):
    return refresh(spark, source.until(day("2026-03-15")), str(root), day("2026-03-15"))


@pytest.fixture(scope="module")
def undisturbed(spark, source, tmp_path_factory):
    return refresh(
        spark,
        source,
        run_initial_refresh(spark, source, tmp_path_factory.mktemp("warehouse")).root,
        AS_OF,
    )


def test_refresh_retains_old_fills_and_expires_old_positions(undisturbed):
    totals = dict(values(undisturbed.totals(), "table_name", "total_usd"))
    assert [
        totals[name]
        for name in (
            "stage_fills",
            "trader_daily",
            "trader_summary",
            "pnl_distribution",
        )
    ] == [40] * 4
    assert totals["stage_positions"] == totals["open_interest"] == 30


@pytest.mark.parametrize("moves", [0, 1, 4, 7])
def test_interrupted_refresh_recovers_on_retry(
    spark, source, undisturbed, tmp_path, interrupt, moves
):
    warehouse = run_initial_refresh(spark, source, tmp_path)
    interrupt(moves)
    with pytest.raises(InterruptedError):
        refresh(spark, source, warehouse.root, AS_OF)
    refresh(spark, source, warehouse.root, AS_OF)
    for name in TABLES:
        assert_tables_equal(warehouse.read(name), undisturbed.read(name))


def test_full_refresh_overwrites_existing_data_and_updates_views(
    spark, source, tmp_path
):
    refresh(
        spark,
        source,
        run_initial_refresh(spark, source, tmp_path).root,
        AS_OF,
        full_refresh=True,
    )
    assert values(spark.table("trader_summary"), "trader", "first_trade_date") == [
        ("a", day("2026-04-20")),
        ("c", day("2026-04-20")),
    ]


def test_fill_is_staged_with_null_volume_on_overflow(staged, tmp_path):
    fills = [make_fill(1, "a", price=10**9, size=10**9), make_fill(2, "a")]
    load_fills(write_tables(tmp_path, fills=fills), staged, AS_OF)
    assert values(staged.read(), "trade_id", "volume_usd") == [(1, None), (2, 10)]


def test_retried_backfill_moves_trader_to_earlier_cohort(
    spark, source, tmp_path, interrupt
):
    refresh(spark, source, str(tmp_path), AS_OF)
    interrupt(1)
    with pytest.raises(InterruptedError):
        backfill(spark, source, str(tmp_path))
    summary = (
        backfill(spark, source, str(tmp_path))
        .read("trader_summary")
        .filter("trader = 'a'")
    )
    assert values(summary, "first_trade_date", "total_trades") == [
        (day("2026-03-10"), 2)
    ]


def test_backfill_of_later_range_leaves_no_gap_and_preserves_existing_fills(
    staged, tmp_path
):
    load_fills(
        write_tables(tmp_path / "first", fills=[make_fill(2, "a", "2026-04-02")]),
        staged,
        AS_OF,
    )
    fills = [make_fill(n, "a", f"2026-04-0{n}", price=11) for n in range(1, 6)] + [
        make_fill(2, "a", "2026-04-04", price=11)
    ]
    backfill_fills(
        write_tables(tmp_path / "later", fills=fills),
        staged,
        day("2026-04-04"),
        day("2026-04-04"),
    )
    assert values(staged.read(), "trade_id", "price") == [(2, 10), (3, 11), (4, 11)]
