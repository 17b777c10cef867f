"""Check that streaming results are independent of input file boundaries and job restarts."""

import os
import shutil
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_matches_sql
from tests.rows import (
    make_arrow_table,
    parse_utc,
    day,
    make_fill,
    make_trade,
    values,
    write_parquet_file,
)
from tradelake.cli import STREAMS
from tradelake.plans.sql import TRADER_DAILY_SQL
from tradelake.sources.table import Table
from tradelake.streaming import jobs, runner, sql
from tradelake.streaming.runner import read_fills_stream


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that adds a fills file to the landing directory, runs a job and returns its output."""
    landing_dir = tmp_path / "landing"

    def write_and_run(job, fills):
        table = make_arrow_table("fills", fills) if isinstance(fills, list) else fills
        write_parquet_file(
            landing_dir / f"{len(list(landing_dir.glob('*')))}.parquet", table
        )
        return job(
            read_fills_stream(spark, str(landing_dir), files_per_batch=1),
            str(tmp_path / "job"),
        )

    return write_and_run


@pytest.mark.parametrize("name", STREAMS)
def test_out_of_order_stream_matches_batch_result_after_restart(
    spark, awkward_tables, tmp_path, deliver, interrupt, name
):
    fills = pq.read_table(f"{awkward_tables}/fills.parquet")
    shuffled = fills.take(Random(1).sample(range(len(fills)), len(fills)))
    deliver(STREAMS[name], shuffled[:900])
    # Interrupt jobs with deduplication state after they commit it but before they update the output table.
    interrupt(1 if (tmp_path / "job" / "seen").exists() else 0)
    with pytest.raises(StreamingQueryException, match="job killed"):
        deliver(STREAMS[name], shuffled[800:1700])
    assert_matches_sql(
        deliver(STREAMS[name], shuffled[1700:]),
        awkward_tables,
        getattr(sql, f"{name.upper()}_SQL"),
    )


def test_checkpoint_loss_does_not_double_count(
    spark, awkward_tables, tmp_path, deliver
):
    fills = pq.read_table(f"{awkward_tables}/fills.parquet")
    deliver(jobs.stream_trader_daily, fills[:1000])
    restored_dir = tmp_path / "restored"
    shutil.copytree(
        tmp_path / "job", restored_dir, ignore=shutil.ignore_patterns("checkpoint")
    )
    write_parquet_file(tmp_path / "landing" / "rest.parquet", fills[1000:])
    result_df = jobs.stream_trader_daily(
        read_fills_stream(spark, str(tmp_path / "landing")), str(restored_dir)
    )
    assert_matches_sql(result_df, awkward_tables, TRADER_DAILY_SQL)


def test_stream_discovers_date_partitions_and_files_with_old_mtimes(spark, tmp_path):
    for index, partition_date in enumerate(["2026-04-06", "2026-04-07"]):
        path = tmp_path / f"lake/date={partition_date}/fills.parquet"
        write_parquet_file(
            path,
            make_arrow_table("fills", [make_fill(index, "a", "2026-04-06")]),
            without=("date", "priority_gas"),
        )
        if index:
            os.utime(path, (1e9, 1e9))
        staged_df = jobs.stream_fills(
            read_fills_stream(spark, str(tmp_path / "lake")), str(tmp_path / "job")
        )
    assert values(staged_df, "trade_id", "partition_date") == [
        (0, day("2026-04-06")),
        (1, day("2026-04-07")),
    ]


@pytest.mark.parametrize("name", STREAMS)
def test_job_without_input_files_returns_empty_table(spark, tmp_path, name):
    (tmp_path / "landing").mkdir()
    assert STREAMS[name](
        read_fills_stream(spark, str(tmp_path / "landing")), str(tmp_path / "job")
    ).isEmpty()


def test_fills_are_upserted_by_key_across_date_partitions(deliver):
    deliver(
        jobs.stream_fills,
        [make_fill(1, "a"), make_fill(2, "a"), make_fill(3, "a"), make_fill(None, "a")],
    )
    deliver(jobs.stream_fills, [])
    updates = [
        make_fill(1, "a", "2026-04-08", price=11),
        make_fill(2, "a", timestamp=None, price=12),
        make_fill(None, "a"),
    ]
    assert values(
        deliver(jobs.stream_fills, updates * 2), "trade_id", "price", "trade_date"
    ) == [
        (1, 11, day("2026-04-08")),
        (2, 12, None),
        (3, 10, day("2026-04-06")),
        *[(None, 10, day("2026-04-06"))] * 2,
    ]


def test_staged_fills_are_matched_on_unsigned_ids(spark, tmp_path, deliver):
    for trade_date in ("2026-04-06", "2026-04-07"):
        fills = make_arrow_table("fills", [make_fill(1, "a", trade_date)])
        for name in ("order_id", "trade_id", "twap_id"):
            fills = fills.set_column(
                fills.schema.get_field_index(name),
                name,
                pa.array([2**64 - 1], pa.uint64()),
            )
        deliver(jobs.stream_fills, fills)
    staged_df = Table(spark, str(tmp_path / "job/table")).read()
    assert values(staged_df, "trade_id", "trade_date") == [
        (2**64 - 1, day("2026-04-07"))
    ]


def test_late_fill_updates_candle_open(deliver):
    deliver(
        jobs.stream_candles, make_trade(2, "a", "b", "2026-04-06 12:00:30", price=11)
    )
    candles = deliver(
        jobs.stream_candles, make_trade(1, "a", "b", "2026-04-06 12:00:10", price=9)
    )
    assert values(candles, "open", "close", "trade_count") == [(9, 11, 2)]


def test_unmatched_trade_is_replaced_when_counterparty_fill_has_different_terms(
    deliver,
):
    unmatched_df = deliver(
        jobs.stream_trade_matching,
        [make_fill(1, "maker", "2026-04-01", crossed=False, price=9)],
    )
    assert values(unmatched_df, "taker", "maker", "price") == [(None, "maker", 9)]
    matched_df = deliver(
        jobs.stream_trade_matching, [make_fill(1, "taker", "2026-04-06")]
    )
    assert values(matched_df, "taker", "maker", "price") == [("taker", "maker", 10)]


def test_out_of_order_fill_updates_totals_but_not_position(deliver):
    deliver(
        jobs.stream_live_positions,
        [make_fill(2, "a", start_position=1, side="sell", realized_pnl=3)],
    )
    positions = deliver(
        jobs.stream_live_positions, [make_fill(1, "a", "2026-03-01", realized_pnl=1)]
    )
    assert values(positions, "position", "fill_count", "realized_pnl") == [(0, 2, 4)]


def test_change_feed_contains_only_changed_rows_after_compaction(
    spark, tmp_path, deliver, monkeypatch
):
    monkeypatch.setattr(runner, "MAX_WRITES_PER_DAY", 1)
    change_feed, dedup_state = (
        Table(spark, str(tmp_path / "job" / name)) for name in ("changes", "seen")
    )
    deliver(
        jobs.stream_live_positions,
        [make_fill(1, f"idle {index}") for index in range(60)] + [make_fill(1, "a")],
    )
    for batch in (2, 3):
        positions = deliver(
            jobs.stream_live_positions,
            [make_fill(batch, "a", start_position=batch - 1), make_fill(1, "a")],
        )
        assert values(
            change_feed.read(since=batch - 1), "trader", "position", "fill_count"
        ) == [("a", batch, batch)]
        assert len(dedup_state.version().folders) == 1
    assert values(positions, "fill_count") == [1] * 60 + [3]


def test_changes_are_published_after_failure_between_state_and_feed_commits(
    spark, tmp_path, deliver, interrupt
):
    interrupt(2)
    with pytest.raises(StreamingQueryException, match="job killed"):
        deliver(jobs.stream_live_positions, [make_fill(1, "a")])
    deliver(jobs.stream_live_positions, [make_fill(2, "b")])
    assert values(
        Table(spark, str(tmp_path / "job/changes")).read(), "trader", "fill_count"
    ) == [("a", 1), ("b", 1)]


def test_late_fills_rewrite_only_affected_sessions(spark, tmp_path, deliver):
    deliver(
        jobs.stream_trader_sessions,
        [make_fill(n, "a", f"2026-04-{n:02} 12:00") for n in range(1, 31)],
    )
    deliver(
        jobs.stream_trader_sessions,
        [
            make_fill(40, "new", "2026-04-01 12:00"),
            make_fill(41, "a", "2026-04-10 11:30"),
        ],
    )
    written_df = Table(spark, str(tmp_path / "job/table")).read(since=1)
    assert values(written_df, "trader", "fill_count") == [("a", 2), ("new", 1)]


def test_late_fill_merges_two_sessions_across_midnight(deliver):
    separate_sessions = deliver(
        jobs.stream_trader_sessions,
        [make_fill(1, "a", "2026-04-06 23:40"), make_fill(3, "a", "2026-04-07 00:40")],
    )
    assert separate_sessions.count() == 2
    merged_sessions = deliver(
        jobs.stream_trader_sessions, [make_fill(2, "a", "2026-04-07 00:10")]
    )
    assert values(merged_sessions, "started_at", "fill_count") == [
        (parse_utc("2026-04-06 23:40"), 3)
    ]


def test_second_trader_after_midnight_triggers_alerts_for_previous_day(deliver):
    deliver(
        jobs.stream_liquidation_alerts,
        [make_fill(n, "a", "2026-04-06 23:57:30", is_liquidation=True) for n in (1, 2)],
    )
    windows = deliver(
        jobs.stream_liquidation_alerts,
        [make_fill(3, "b", "2026-04-07 00:00", is_liquidation=True)],
    )
    assert windows.count() == 8
    assert values(windows.filter("alert"), "window_start") == [
        parse_utc("2026-04-06 23:56"),
        parse_utc("2026-04-06 23:57"),
    ]
