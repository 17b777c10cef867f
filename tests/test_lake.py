import os
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_tables_equal
from tests.rows import (
    make_arrow_table,
    make_order_book,
    candle,
    day,
    make_fill,
    make_df,
    position,
    values,
    write_parquet_file,
)
from tradelake.closing import liquidations_between
from tradelake.markets.queries import market_volume
from tradelake.sources import queries
from tradelake.sources.catalog import DATASETS, Source
from tradelake.sources.mirror import mirror, get_runs_table
from tradelake.sources.publish import (
    publish,
    publish_fills,
    read_published_fills,
    route_fills,
)
from tradelake.sources.reader import (
    read_books,
    read_dataset,
    read_latest_snapshot,
    read_snapshots,
)
from tradelake.sources.remote import connect_bucket
from tradelake.sources.table import Table

PATH_COLUMNS = ("date", "file_name")


def write_fills(root, dex, date, rows, without=()):
    path = root / f"by_dex/{dex}/fills/perp/all/date={date}/fills.parquet"
    write_parquet_file(
        path,
        make_arrow_table("fills", [row | {"dex": dex} for row in rows]),
        ("date", *without),
    )


def write_snapshot(root, date, file_name, *users):
    path = root / f"global/snapshots/perp/all/date={date}/{file_name}"
    write_parquet_file(
        path,
        make_arrow_table("perp_snapshots", list(map(position, users))),
        PATH_COLUMNS,
    )


@pytest.fixture
def lake(tmp_path):
    """Build a nine-file lake: fills with a date gap and a schema change, snapshots, and order books with special characters in their file names."""
    root = tmp_path / "the lake"
    write_fills(
        root,
        "core",
        "2026-03-01",
        [make_fill(1, "a")] * 2,
        without=("deployer_fee", "priority_gas"),
    )
    write_fills(root, "core", "2026-03-03", [make_fill(2, "a", deployer_fee=2)])
    write_fills(root, "east", "2026-03-03", [make_fill(3, "b", priority_gas=3)])
    write_snapshot(root, "2026-03-01", "9_2000.parquet", "a", "b")
    write_snapshot(root, "2026-03-01", "latest.parquet", "a")
    for dex, coin in [
        ("core", "AAA"),
        ("core", "AAA%2FQUSA"),
        ("east", "AAA"),
        ("east", "b月+ [1]"),
    ]:
        path = root / f"by_dex/{dex}/orderbook/1m/perps/date=2026-03-01/{coin}.parquet"
        write_parquet_file(
            path,
            make_arrow_table(
                "order_books", [make_order_book("2026-03-01", [("1.0", "2")], [])]
            ),
            ("dex", *PATH_COLUMNS),
        )
    return root


def test_reads_fills_across_schema_versions(spark, lake):
    fills = read_dataset(spark, lake, "perp_fills")
    assert len(fills.columns) == 29
    assert values(fills.distinct(), "dex", "date", "deployer_fee", "priority_gas") == [
        ("core", day("2026-03-01"), None, None),
        ("core", day("2026-03-03"), 2, None),
        ("east", day("2026-03-03"), None, 3),
    ]


def test_prunes_partitions_by_venue_and_date(spark, lake):
    fills = read_dataset(
        spark, Source(str(lake), ["core"], first_day=day("2026-03-02")), "perp_fills"
    )
    assert values(fills, "trade_id") == [2]
    assert len(fills.inputFiles()) == 1


def test_missing_dates_subsets_and_venues_return_no_rows(spark, lake):
    assert read_dataset(spark, lake, "perp_fills", "adl").isEmpty()
    assert read_dataset(spark, Source(str(lake), ["north"]), "perp_fills").isEmpty()
    assert read_dataset(
        spark, Source(str(lake)).since(day("2027-01-01")), "order_books"
    ).isEmpty()


def test_invalid_names_and_paths_raise(spark, lake):
    with pytest.raises(ValueError, match="unknown dataset"):
        read_dataset(spark, lake, "trades")
    with pytest.raises(ValueError, match="no subset"):
        read_dataset(spark, lake, "spot_fills", "adl")
    with pytest.raises(TypeError, match="list of venues"):
        Source(str(lake), "core")
    with pytest.raises(FileNotFoundError):
        read_dataset(spark, lake / "elsewhere", "fills")


def test_rows_in_both_global_and_venue_folders_are_read_once(spark, tmp_path):
    bars = make_arrow_table(
        "candles",
        [candle("2026-03-01"), candle("2026-03-01", dex="east", coin="east:AAA")],
    )
    write_parquet_file(
        tmp_path / "global/candles/1s/date=2026-03-01/candles.parquet", bars, ("date",)
    )
    write_parquet_file(
        tmp_path / "by_dex/east/candles/1s/date=2026-03-01/candles.parquet",
        bars[1:],
        ("date",),
    )
    assert values(read_dataset(spark, tmp_path, "candles"), "dex") == ["core", "east"]
    for dexes in (["east"], ["core"], ["core", "east"]):
        assert (
            values(read_dataset(spark, Source(str(tmp_path), dexes), "candles"), "dex")
            == dexes
        )


def test_missing_fill_datasets_are_derived_from_available_ones(spark, lake, tmp_path):
    assert values(read_dataset(spark, lake, "fills"), "trade_id") == [1, 1, 2, 3]
    raw_fills = make_arrow_table(
        "fills",
        [
            make_fill(1, "a", twap_id=5),
            make_fill(2, "a"),
            make_fill(3, "a", asset_class="spot"),
        ],
    )
    write_parquet_file(
        tmp_path / "raw/global/fills/raw/date=2026-03-01/fills.parquet",
        raw_fills,
        ("date",),
    )
    assert values(
        read_dataset(spark, tmp_path / "raw", "perp_fills", "twap_fills"), "trade_id"
    ) == [1]
    assert values(read_dataset(spark, tmp_path / "raw", "spot_fills"), "trade_id") == [
        3
    ]


def test_missing_subset_is_derived_from_all_perp_fills(spark, tmp_path):
    write_fills(
        tmp_path,
        "core",
        "2026-03-01",
        [make_fill(1, "a", is_liquidation=True), make_fill(2, "a")],
    )
    assert values(
        read_dataset(spark, tmp_path, "perp_fills", "liquidations"), "trade_id"
    ) == [1]


def test_source_folder_is_resolved_per_venue_and_date(spark, tmp_path):
    def make_liquidation(trade_id, dex):
        return make_fill(trade_id, "a", dex=dex, is_liquidation=True)

    layout = {
        "global/fills/raw/date=2026-03-01": [
            make_liquidation(1, "a"),
            make_liquidation(2, "b"),
        ],
        "by_dex/a/fills/perp/all/date=2026-03-01": [make_liquidation(1, "a")],
        "by_dex/a/fills/perp/all/date=2026-03-02": [make_liquidation(3, "a")],
        "by_dex/a/fills/perp/liquidations/date=2026-03-02": [make_liquidation(3, "a")],
        "by_dex/b/fills/perp/all/date=2026-03-02": [make_liquidation(4, "b")],
    }
    for folder, rows in layout.items():
        write_parquet_file(
            tmp_path / folder / "fills.parquet",
            make_arrow_table("fills", rows),
            ("date",),
        )
    for dataset in (["fills"], ["perp_fills"], ["perp_fills", "liquidations"]):
        for dexes, expected_ids in [
            (None, [1, 2, 3, 4]),
            (["a"], [1, 3]),
            (["b"], [2, 4]),
            (["a", "b"], [1, 2, 3, 4]),
        ]:
            assert (
                values(
                    read_dataset(spark, Source(str(tmp_path), dexes), *dataset),
                    "trade_id",
                )
                == expected_ids
            )


def test_latest_snapshot_reads_only_latest_non_empty_partition(spark, lake):
    write_snapshot(lake, "2026-03-02", "10_3000.parquet", "c")
    write_snapshot(lake, "2026-03-03", "11_4000.parquet")
    latest_df = read_latest_snapshot(spark, lake, "perp_snapshots")
    assert values(latest_df, "user") == ["c"] and len(latest_df.inputFiles()) == 1


def test_snapshot_time_is_parsed_from_file_name(spark, lake):
    snapshots = read_snapshots(spark, lake, "perp_snapshots").filter("user = 'a'")
    assert values(snapshots, "block_number", "snapshot_ms") == [(9, 2000), (None, None)]
    files = values(
        queries.snapshot_inventory(spark, lake), "file_name", "users", "is_latest"
    )
    assert files == [("9_2000.parquet", 2, True), ("latest.parquet", 1, False)]


def test_order_book_market_is_parsed_from_path(spark, lake):
    assert values(queries.book_inventory(spark, lake), "market") == [
        "AAA",
        "AAA/QUSA",
        "east:AAA",
        "east:b月+ [1]",
    ]


def test_read_books_prunes_files_by_coin(spark, lake):
    # Write a corrupt file so the test fails if it is read.
    (lake / "by_dex/core/orderbook/1m/perps/date=2026-03-01/BROKEN.parquet").write_text(
        "made up"
    )
    assert values(read_books(spark, lake, "AAA"), "dex") == ["core", "east"]
    assert values(read_books(spark, lake, ["AAA/QUSA", "b月+ [1]"]), "coin") == [
        "AAA%2FQUSA",
        "b月+ [1]",
    ]


def test_ids_preserve_full_uint64_range(spark, tmp_path):
    fills = make_arrow_table("fills", [make_fill(1, "a")])
    for name in ("order_id", "trade_id", "twap_id"):
        fills = fills.set_column(
            fills.schema.get_field_index(name), name, pa.array([2**64 - 1], pa.uint64())
        )
    write_parquet_file(
        tmp_path / "lake/global/fills/raw/date=2026-03-01/fills.parquet",
        fills,
        ("date",),
    )
    mirror(spark, tmp_path / "lake", str(tmp_path / "copy"))
    for root in ("lake", "copy"):
        assert values(read_dataset(spark, tmp_path / root, "fills"), "trade_id") == [
            Decimal(2**64 - 1)
        ]


def test_reports_match_between_published_lake_and_source_tables(
    spark, awkward_tables, tmp_path
):
    publish_fills(read_dataset(spark, awkward_tables, "fills"), str(tmp_path))
    for report in (market_volume, liquidations_between, queries.fill_inventory):
        assert_tables_equal(report(spark, str(tmp_path)), report(spark, awkward_tables))


@pytest.mark.parametrize("object_stores", [(), ("file",)])
def test_publish_writes_all_columns_and_no_empty_partitions(
    spark, tmp_path, monkeypatch, object_stores
):
    monkeypatch.setattr("tradelake.sources.publish.OBJECT_STORES", object_stores)
    publish_fills(
        make_df(spark, "fills", [make_fill(1, "a", twap_id=5)]), str(tmp_path)
    )
    partitions = sorted(
        str(folder.relative_to(tmp_path)) for folder in tmp_path.rglob("date=*")
    )
    assert partitions == [
        "by_dex/core/fills/perp/all/date=2026-04-06",
        "by_dex/core/fills/perp/twap_fills/date=2026-04-06",
        "global/fills/raw/date=2026-04-06",
    ]
    assert [len(pq.read_schema(file)) for file in tmp_path.rglob("*.parquet")] == [
        28
    ] * 3


def test_republish_appends_only_missing_rows(spark, tmp_path, interrupt):
    first_batch = [make_fill(1, "a", builder="front")] * 2
    interrupt(1)
    with pytest.raises(InterruptedError):
        publish_fills(make_df(spark, "fills", first_batch), str(tmp_path))
    for _ in range(2):
        publish_fills(
            make_df(
                spark,
                "fills",
                [*first_batch, make_fill(2, "b"), make_fill(3, "b", "2026-04-07")],
            ),
            str(tmp_path),
        )
    assert values(read_dataset(spark, tmp_path, "fills"), "trade_id") == [1, 1, 2, 3]
    assert values(read_dataset(spark, tmp_path, "perp_fills"), "trade_id") == [
        1,
        1,
        2,
        3,
    ]
    assert values(
        read_dataset(spark, tmp_path, "perp_fills", "builder_fills"), "trade_id"
    ) == [1, 1]


def test_publish_shuffles_once_before_exploding_routes(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(
        "tradelake.sources.publish.publish", lambda df, *_, **options: df.explain()
    )
    publish_fills(make_df(spark, "fills", [make_fill(1, "a")]), str(tmp_path))
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and plan.index("Generate") < plan.index(
        "Exchange"
    )


def test_publish_splits_large_partition_into_multiple_files(
    spark, tmp_path, monkeypatch, many_partitions
):
    monkeypatch.setattr("tradelake.sources.table.ROWS_PER_PIECE", 30)
    write_fills(
        tmp_path / "raw",
        "core",
        "2026-03-01",
        [make_fill(trade_id, "a") for trade_id in range(40)],
    )
    publish_fills(
        read_dataset(spark, tmp_path / "raw", "fills"), str(tmp_path / "lake")
    )
    assert [
        pq.read_metadata(file).num_rows
        for file in (tmp_path / "lake").rglob("*.parquet")
    ] == [10] * 8


def test_publish_fills_matches_route_fills_on_edge_cases(spark, tmp_path):
    fills_with_nulls = [
        make_fill(None, None),
        make_fill(1, "a", dex=None),
        make_fill(1, "a", asset_class=None),
        make_fill(1, "a", timestamp=None),
    ]
    all_subsets_fill = make_fill(
        2,
        "a",
        builder="",
        twap_id=0,
        is_liquidation=True,
        direction="Auto-Deleveraging",
    )
    fills = make_df(spark, "fills", [*fills_with_nulls, all_subsets_fill] * 2)
    publish_fills(fills, str(tmp_path / "gathered"))
    publish(route_fills(fills), str(tmp_path / "routed"))
    actual_df, expected_df = (
        read_published_fills(spark, str(tmp_path / name), fills.schema)
        for name in ("gathered", "routed")
    )
    assert actual_df.count() == 24
    assert_tables_equal(actual_df, expected_df)


def test_publish_writes_nothing_for_empty_input(spark, tmp_path):
    publish_fills(make_df(spark, "fills", []), str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_publish_restores_advisory_partition_size_after_failure(
    spark, tmp_path, settings, interrupt
):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m"})
    interrupt(0)
    with pytest.raises(InterruptedError):
        publish_fills(make_df(spark, "fills", [make_fill(1, "a")]), str(tmp_path))
    assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "32m"


def assert_mirrored(spark, lake, mirror_root):
    for name in ("perp_fills", "perp_snapshots", "order_books"):
        assert_tables_equal(
            read_dataset(spark, mirror_root, name), read_dataset(spark, lake, name)
        )


def test_mirror_copies_only_new_files(spark, lake, tmp_path):
    mirror_root = str(tmp_path / "copy")
    assert mirror(spark, Source(str(lake)).since(day("2026-03-02")), mirror_root) == 2
    assert mirror(spark, lake, mirror_root) == 7
    write_snapshot(lake, "2026-03-01", "10_3000.parquet", "a")
    assert mirror(spark, lake, mirror_root) == 1
    assert mirror(spark, lake, mirror_root) == 0
    assert_mirrored(spark, lake, mirror_root)
    inventory = queries.mirror_inventory(spark, mirror_root, ["perp_fills"])
    assert values(inventory, "date", "row_count", "copied_in_run") == [
        (day("2026-03-01"), 2, 2),
        (day("2026-03-03"), 2, 1),
    ]


def test_mirror_single_venue_without_compaction(spark, lake, tmp_path):
    east_source = Source(str(lake), ["east"])
    assert mirror(spark, east_source, str(tmp_path / "copy"), packed_datasets=()) == 3
    for name in ("perp_fills", "order_books"):
        assert_tables_equal(
            read_dataset(spark, tmp_path / "copy", name),
            read_dataset(spark, east_source, name),
        )


@pytest.mark.parametrize("moves", [0, 3, 5])
def test_mirror_resumes_after_an_interruption(spark, lake, tmp_path, interrupt, moves):
    mirror_root = str(tmp_path / "copy")
    interrupt(moves)
    with pytest.raises(InterruptedError):
        mirror(spark, lake, mirror_root)
    mirror(spark, lake, mirror_root)
    assert_mirrored(spark, lake, mirror_root)


def test_partial_mirror_run_keeps_existing_partitions_readable(spark, tmp_path):
    lake = str(tmp_path / "lake")
    mirror_root = str(tmp_path / "copy")
    publish_fills(
        make_df(
            spark,
            "fills",
            [make_fill(1, "a", "2026-03-01"), make_fill(2, "a", "2026-03-02")],
        ),
        lake,
    )
    for source in (Source(lake, ["core"]), Source(lake).until(day("2026-03-01"))):
        mirror(spark, source, mirror_root)
        assert values(read_dataset(spark, mirror_root, "fills"), "trade_id") == [1, 2]


def test_mirror_replaces_redelivered_files(spark, lake, tmp_path, monkeypatch):
    mirror_root = str(tmp_path / "copy")
    file = lake / "by_dex/east/fills/perp/all/date=2026-03-03/fills.parquet"
    mirror(spark, lake, mirror_root)
    # Simulate a new process, which is not allowed to delete files written by an earlier one.
    monkeypatch.setattr("tradelake.sources.files._own_folders", set())
    original_size = file.stat().st_size
    write_fills(
        lake, "east", "2026-03-03", [make_fill(3, "b", priority_gas=3, price=11)]
    )
    assert file.stat().st_size == original_size
    write_snapshot(lake, "2026-03-01", "latest.parquet", "a", "c")
    books_folder = lake / "by_dex/core/orderbook/1m/perps/date=2026-03-01"
    (books_folder / "AAA.parquet").rename(books_folder / "BBB.parquet")
    assert mirror(spark, lake, mirror_root) == 3
    assert_mirrored(spark, lake, mirror_root)
    second_run_counts = (
        get_runs_table(spark, mirror_root)
        .read()
        .filter("run = 2")
        .groupBy("action")
        .sum("files")
    )
    assert dict(second_run_counts.collect()) == {
        "added": 1,
        "replaced": 2,
        "removed": 1,
        "kept": 6,
    }


def test_resumed_mirror_skips_committed_partitions(spark, lake, tmp_path, interrupt):
    mirror_root = str(tmp_path / "copy")
    committed_file = lake / "by_dex/core/fills/perp/all/date=2026-03-01/fills.parquet"
    interrupt(2)
    with pytest.raises(InterruptedError):
        mirror(spark, lake, mirror_root, ["perp_fills"], bytes_per_commit=1)
    # Corrupt the file, preserving its size and mtime, so the test fails if it is read again.
    original_stat = committed_file.stat()
    committed_file.write_bytes(bytes(original_stat.st_size))
    os.utime(committed_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    assert mirror(spark, lake, mirror_root, ["perp_fills"]) == 2
    assert values(read_dataset(spark, mirror_root, "perp_fills"), "trade_id") == [
        1,
        1,
        2,
        3,
    ]


@pytest.mark.parametrize("job", ["import", "mirror"])
@pytest.mark.parametrize(
    "trade_ids", [list(range(40)), [7] * 40], ids=["distinct", "copies"]
)
def test_skewed_single_file_partition_is_written_by_multiple_tasks(
    spark, tmp_path, settings, monkeypatch, job, trade_ids
):
    settings(
        {
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    monkeypatch.setattr("tradelake.sources.table.ROWS_PER_PIECE", 10, raising=False)
    lake = tmp_path / "lake"
    target = tmp_path / "target"
    write_fills(
        lake, "core", "2026-03-01", [make_fill(trade_id, "a") for trade_id in trade_ids]
    )
    write_fills(
        lake,
        "core",
        "2026-03-02",
        [make_fill(trade_id, "a") for trade_id in (50, 51, 52)],
    )
    if job == "import":
        queries.import_lake(spark, lake, str(target))
    else:
        mirror(spark, lake, str(target), ["perp_fills"], packed_datasets=["perp_fills"])

    folder = target / ("fills" if job == "import" else "by_dex/core/fills/perp/all")
    files = sorted(
        (file.parent.name, pq.read_metadata(file).num_rows)
        for file in folder.rglob("*.parquet")
    )
    assert files == [("date=2026-03-01", 10)] * 4 + [("date=2026-03-02", 3)]
    added_columns = {"market"} if job == "import" else {"file_name", "source_file"}
    for stored_df in (
        Table(spark, str(folder)).read(),
        spark.read.parquet(str(folder)).drop("load"),
    ):
        assert set(stored_df.columns) == {
            *DATASETS["fills"].schema.names,
            *added_columns,
        }
        assert values(stored_df, "trade_id") == [*trade_ids, 50, 51, 52]


def test_reads_lake_directly_from_s3_uri(spark, lake):
    # Use Hadoop ViewFs to mount the local lake as a fake S3 bucket.
    session = spark.newSession()
    session.conf.set(
        "fs.s3a.impl", "org.apache.hadoop.fs.viewfs.ViewFileSystemOverloadScheme"
    )
    session.conf.set("fs.viewfs.mounttable.stand-in.link./data", lake.parent.as_uri())
    root = connect_bucket(session, f"s3://stand-in/data/{lake.name}", "eu-west-1")
    assert values(read_dataset(session, root, "perp_fills"), "trade_id") == [1, 1, 2, 3]


def test_mirror_preserves_columns_not_in_schema(spark, tmp_path):
    folder = f"{DATASETS['candles'].global_folder}/date=2026-03-01"
    bars = make_arrow_table("candles", [candle("2026-03-01")]).append_column(
        "novelty", pa.array(["kept"])
    )
    write_parquet_file(tmp_path / "lake" / folder / "candles.parquet", bars, ("date",))
    mirror(spark, tmp_path / "lake", str(tmp_path / "copy"))
    assert values(
        spark.read.parquet(str((tmp_path / "copy" / folder).parent)), "novelty"
    ) == ["kept"]


def test_connect_bucket_sets_per_bucket_hadoop_config(spark):
    # The bucket is fake and is never contacted.
    session = spark.newSession()
    assert (
        connect_bucket(session, "s3://made-up/lake/", "eu-west-1")
        == "s3a://made-up/lake"
    )
    hadoop_conf = session._jsparkSession.sessionState().newHadoopConf()
    assert hadoop_conf.get("fs.s3a.bucket.made-up.requester.pays.enabled") == "true"
    assert hadoop_conf.get("fs.s3a.bucket.made-up.endpoint.region") == "eu-west-1"
    assert hadoop_conf.get("fs.s3a.requester.pays.enabled") != "true"
    with pytest.raises(ValueError, match="s3://bucket"):
        connect_bucket(session, "/local/lake", "eu-west-1")
