from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit, raise_error

from tests.rows import values
from tradelake.operators.merge import SchemaDiff, merge_into, near_keys_of
from tradelake.session import delete_checkpoint, checkpoint, get_checkpoint_dir
from tradelake.sources.table import Table, materialize


@pytest.fixture
def rows(spark):
    """Return a function that builds a DataFrame from (id, part, note) tuples."""
    schema = pa.schema({"id": pa.int64(), "part": pa.int64(), "note": pa.string()})

    def build_df(*records):
        return spark.createDataFrame(
            pa.Table.from_pylist(
                [dict(zip(schema.names, row)) for row in records], schema
            )
        )

    return build_df


@pytest.fixture
def table(spark, tmp_path, rows):
    seeded_table = Table(spark, str(tmp_path / "odd [name]"), "part")
    seeded_table.replace(
        rows((1, 1, "old"), (2, 1, "old"), (3, 2, "old"), (4, None, "old"))
    )
    return seeded_table


def read_table_rows(table):
    return values(table.read(), "id", "part", "note")


def test_merge_moves_rows_between_partitions_and_drops_empty_partitions(table, rows):
    merge_into(table, rows((3, 1, "moved"), (4, 5, "moved"), (9, 1, "new")), ["id"])
    assert read_table_rows(table) == [
        (1, 1, "old"),
        (2, 1, "old"),
        (3, 1, "moved"),
        (4, 5, "moved"),
        (9, 1, "new"),
    ]
    assert table.partitions() == ["1", "5"]


def test_merge_rewrites_only_partitions_with_matching_keys(table, rows):
    merge_into(table, rows((3, 2, "changed"), (9, 1, "new")), ["id"])
    assert values(table.read(since=1), "id") == [3, 9]


def test_merge_is_idempotent_and_empty_batch_is_noop(table, rows):
    merge_into(table, rows((1, 2, "changed")), ["id"])
    expected = read_table_rows(table)
    merge_into(table, rows((1, 2, "changed")), ["id"])
    merge_into(table, rows(), ["id"])
    assert read_table_rows(table) == expected


def test_interrupted_write_leaves_table_unchanged(table, rows, interrupt):
    original_rows = read_table_rows(table)
    interrupt(0)
    with pytest.raises(InterruptedError):
        table.replace(rows((7, 7, "new")))
    assert read_table_rows(table) == original_rows
    table.replace(rows((7, 7, "new")))
    assert read_table_rows(table) == [(7, 7, "new")]


def test_reads_have_snapshot_isolation(table, rows):
    snapshot_df = table.read()
    table.replace(rows())
    assert values(snapshot_df, "id") == [1, 2, 3, 4]
    assert table.is_empty() and read_table_rows(table) == []


def test_unused_folders_lists_only_superseded_folders(table, rows):
    assert table.unused_folders() == []
    merge_into(table, rows((3, 2, "changed")), ["id"])
    (unused,) = map(Path, table.unused_folders())
    assert unused.name == "part=2" and unused.parent.name.startswith("load=v1-")


def test_merge_evaluates_batch_once_and_rewrites_only_matching_files(
    spark, table, rows, settings
):
    settings({"spark.sql.files.maxRecordsPerFile": "1"})
    table.replace(rows((1, 1, "old"), (2, 1, "old"), (3, 1, "old"), (50, 2, "old")))
    batch_df = rows((2, 1, "changed"), (90, 3, "new"), (99, 3, "new"))
    rows_evaluated = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for record_batch in batches:
            rows_evaluated.add(len(record_batch))
            yield record_batch

    assert values(table.read().filter(near_keys_of(batch_df, "id", "part")), "id") == [
        2
    ]
    merge_into(table, batch_df.mapInArrow(count_rows, batch_df.schema), ["id"])
    assert rows_evaluated.value == 3
    assert values(table.read(since=2), "id") == [2, 90, 99] and values(
        table.read(), "id"
    ) == [1, 2, 3, 50, 90, 99]


def test_merge_writes_batch_only_once(table, rows, monkeypatch):
    original_write = DataFrameWriter.parquet
    rows_per_file = {}

    def write_and_count(writer, path, *args, **options):
        original_write(writer, path, *args, **options)
        rows_per_file.update(
            {
                file: pq.read_metadata(file).num_rows
                for file in Path(urlsplit(path).path).rglob("*.parquet")
            }
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    merge_into(table, rows((0, 1, "late"), (8, 3, "new"), (9, 4, "new")), ["id"])
    assert sum(rows_per_file.values()) == 3
    assert values(table.read(since=1), "id") == [0, 8, 9]


def test_merge_does_not_rescan_newer_partitions_for_key_ranges(
    table, rows, monkeypatch
):
    scanned_ids = []

    def spy_near_keys_of(batch_df, *args):
        scanned_ids.extend(values(batch_df, "id"))
        return near_keys_of(batch_df, *args)

    monkeypatch.setattr("tradelake.operators.merge.near_keys_of", spy_near_keys_of)
    merge_into(table, rows((0, 1, "late"), (3, 3, "moved"), (9, 4, "new")), ["id"])
    assert scanned_ids == [0]
    assert values(table.read(), "id", "part") == [
        (0, 1),
        (1, 1),
        (2, 1),
        (3, 3),
        (4, None),
        (9, 4),
    ]


def test_merge_never_matches_null_keys_and_keeps_batch_duplicates(table, rows):
    table.replace(
        rows((1, None, "old"), (1, None, "old"), (2, None, "old"), (None, None, "old"))
    )
    merge_into(table, rows((1, 3, "first"), (1, 3, "second"), (None, 3, "new")), ["id"])
    merge_into(table, rows((2, None, "changed"), (None, 4, "new")), ["id"])
    non_null_key_rows = [(1, 3, "first"), (1, 3, "second"), (2, None, "changed")]
    assert read_table_rows(table) == [
        *non_null_key_rows,
        (None, 3, "new"),
        (None, 4, "new"),
        (None, None, "old"),
    ]


def test_interrupted_merge_leaves_table_unchanged_and_can_be_retried(
    table, rows, interrupt
):
    original_rows = read_table_rows(table)
    batch_df = rows((1, 1, "changed"), (9, 3, "new"))
    interrupt(0)
    with pytest.raises(InterruptedError):
        merge_into(table, batch_df, ["id"])
    assert read_table_rows(table) == original_rows
    merge_into(table, batch_df, ["id"])
    table.reclaim()
    assert read_table_rows(table) == [
        (1, 1, "changed"),
        *original_rows[1:],
        (9, 3, "new"),
    ]


def test_failed_merge_does_not_apply_schema_change(table, rows):
    original_rows = read_table_rows(table)
    with pytest.raises(Exception, match="bad batch"):
        merge_into(
            table,
            rows((5, 1, "new"))
            .select("id", "part")
            .filter(raise_error("bad batch").isNull()),
            ["id"],
        )
    assert read_table_rows(table) == original_rows


def test_table_is_readable_as_plain_parquet_after_reclaim(
    spark, tmp_path, rows, settings
):
    settings({"spark.sql.files.maxRecordsPerFile": "1"})
    table = Table(spark, str(tmp_path), "part")
    table.replace(rows((7, 1, "first")))
    table.replace(rows((1, 1, "second"), (2, 1, "second")))
    merge_into(table, rows((2, 1, "third")), ["id"])
    assert table.reclaim(retention=1).freed_paths == 1
    assert values(spark.read.parquet(str(tmp_path)), "id") == [1, 2, 2]
    assert table.reclaim().freed_bytes > 0 and table.reclaim() == (0, 0, [])
    assert values(
        spark.read.parquet(str(tmp_path)), "id", "part", "note"
    ) == read_table_rows(table)


def test_reclaim_reports_but_does_not_delete_paths_from_other_runs(
    table, rows, monkeypatch
):
    monkeypatch.setattr("tradelake.sources.files._own_folders", set())
    table.replace(rows((7, 7, "new")))
    freed_paths, _, (skipped_path,) = table.reclaim()
    assert freed_paths == 0 and Path(skipped_path).exists()


def test_merge_evolves_schema_without_backfilling(table, rows):
    batch_df = rows((5, 1, "new")).select(
        col("id").cast("double"), "part", lit(True).alias("flag")
    )
    assert SchemaDiff(table.schema(), batch_df.schema) == (["flag"], ["note"], ["id"])
    merge_into(table, batch_df, ["id"])
    assert table.read().dtypes == batch_df.dtypes
    assert values(table.read(), "id", "flag") == [
        (1.0, None),
        (2.0, None),
        (3.0, None),
        (4.0, None),
        (5.0, True),
    ]


def test_append_rejects_mismatched_schema_or_partitioning(spark, tmp_path, table, rows):
    with pytest.raises(ValueError, match="must have the columns"):
        table.append(rows((5, 1, "new")).drop("note"))
    with pytest.raises(ValueError, match="partitioned by part"):
        Table(spark, str(tmp_path / "odd [name]"), "id").append(rows((5, 1, "new")))
    assert table.version().number == 1


def test_dropped_then_readded_column_is_null_for_existing_rows(table, rows):
    merge_into(table, rows((5, 1, "")).drop("note"), ["id"])
    merge_into(table, rows((6, 1, "new")), ["id"])
    assert values(table.read().dropna(subset="note"), "id") == [6]


def test_materialize_overwrites_table_and_registers_view(spark, tmp_path, rows):
    materialize(rows((1, 1, "old")), str(tmp_path))
    materialize(rows((2, 1, "new")), str(tmp_path), view="notes")
    assert values(spark.sql("SELECT note FROM notes"), "note") == ["new"]
    assert values(spark.read.parquet(str(tmp_path)), "note") == ["new"]


def test_reading_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table"):
        Table(spark, str(tmp_path)).read()


def test_checkpoint_writes_to_checkpoint_dir(spark):
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in file
        for file in checkpoint(spark.range(3)).inputFiles()
    )


def test_delete_checkpoint_removes_only_checkpoint_files(spark, table):
    checkpointed_df = checkpoint(table.read())
    for df in (checkpointed_df, table.read()):
        delete_checkpoint(df)
    assert not any(
        Path(file.removeprefix("file://")).exists()
        for file in checkpointed_df.inputFiles()
    )
    assert len(read_table_rows(table)) == 4


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert get_checkpoint_dir(cluster_session) == "hdfs:///shared"
