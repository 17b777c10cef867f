import re
from pathlib import Path

import pytest

from tests.rows import (
    make_arrow_table,
    candle,
    make_fill,
    position,
    make_trade,
    values,
    write_parquet_file,
    write_tables,
)
from tradelake.cli import REPORTS, STREAMS, main
from tradelake.metrics.dashboard import OVERVIEW
from tradelake.sources.table import Table

pytestmark = pytest.mark.usefixtures("spark")


def run(*args):
    return main(list(map(str, args)))


def test_every_report_and_stream_is_documented():
    report_docs = (Path(__file__).parents[1] / "REPORTS.md").read_text(encoding="utf-8")
    assert set(re.findall(r"^\| `(\w+)`", report_docs, re.MULTILINE)) == {
        *REPORTS,
        *STREAMS,
    }


def test_daily_pipeline_end_to_end(spark, tmp_path):
    warehouse_dir, widgets_dir, violations_dir = (
        tmp_path / name for name in ("warehouse", "widgets", "offenders")
    )
    valid_source = write_tables(
        tmp_path / "sound",
        fills=make_trade(1, "a", "b"),
        perp_snapshots=[position("a")],
    )
    assert run("refresh", valid_source, warehouse_dir, "--as-of", "2026-04-06") == 0
    assert run("validate", warehouse_dir) == 0
    assert run("dashboard", warehouse_dir, widgets_dir, "--as-of", "2026-04-06") == 0
    assert {folder.name for folder in widgets_dir.iterdir()} == set(OVERVIEW)
    assert values(
        Table(spark, str(widgets_dir / "active_traders")).read(), "unique_traders"
    ) == [2]

    invalid_source = write_tables(
        tmp_path / "faulty", fills=[make_fill(2, "c", "2026-04-07", base_symbol=None)]
    )
    assert run("refresh", invalid_source, warehouse_dir, "--as-of", "2026-04-07") == 0
    assert run("validate", warehouse_dir, "--offenders", violations_dir) == 1
    assert values(
        Table(spark, str(violations_dir / "trader_daily/not_null/base_symbol")).read(),
        "trader",
    ) == ["c"]

    query = "SELECT count(*) AS n FROM trader_summary LEFT ANTI JOIN perp_fills ON trader = address"
    assert (
        run(
            "sql",
            invalid_source,
            query,
            "--warehouse",
            warehouse_dir,
            "--output",
            tmp_path / "answer",
        )
        == 0
    )
    assert values(spark.read.parquet(str(tmp_path / "answer")), "n") == [2]


def test_report_accepts_parameters_as_cli_options(spark, tmp_path):
    candles = [
        candle("2026-04-06 12:00"),
        candle("2026-04-06 12:14"),
        candle("2026-04-06 12:15"),
        candle("2026-04-07"),
    ]
    source = write_tables(
        tmp_path, candles=[*candles, candle("2026-04-06", coin="other")]
    )
    options = [
        "--width",
        900,
        "--coin",
        "AAA",
        "--until",
        "2026-04-06",
        "--output",
        tmp_path / "bars",
    ]
    assert run("report", "resample_candles", source, *options) == 0
    assert values(spark.read.parquet(str(tmp_path / "bars")), "trade_count") == [1, 2]


def test_stale_source_fails_the_freshness_command(tmp_path, capsys):
    assert (
        run(
            "freshness", write_tables(tmp_path, fills=[make_fill(1, "a", "2020-01-01")])
        )
        == 1
    )
    assert "error" in capsys.readouterr().out


def test_missing_source_is_a_usage_error(tmp_path, capsys):
    with pytest.raises(SystemExit, match="2"):
        run("freshness", tmp_path / "nowhere")
    assert "is no lake" in capsys.readouterr().err


def test_stream_reads_mirrored_files(spark, tmp_path, capsys):
    fills = make_arrow_table("fills", make_trade(1, "a", "b"))
    write_parquet_file(
        tmp_path / "lake/global/fills/raw/date=2026-04-06/fills.parquet",
        fills,
        without=("date",),
    )
    assert run("mirror", tmp_path / "lake", tmp_path / "copy") == 0
    assert "copied 1 files" in capsys.readouterr().out
    assert (
        run(
            "stream",
            "stream_trade_matching",
            tmp_path / "copy/global/fills/raw",
            tmp_path / "job",
        )
        == 0
    )
    assert values(
        Table(spark, str(tmp_path / "job/table")).read(), "taker", "maker"
    ) == [("a", "b")]
