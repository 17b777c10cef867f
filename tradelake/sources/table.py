"""Versioned Parquet tables with atomic commits.

Overwriting a folder deletes the old rows before the new ones are committed, so a job that fails midway
loses data. Instead, Spark always writes to a new folder, and a small version manifest, created last, lists
the folders or individual files that make up the table::

    <table>/load=v3-<id>/trade_date=2026-04-03/part-....parquet
    <table>/_versions/00000003.json

Writes never delete data, so readers of older versions are unaffected. ``reclaim`` vacuums superseded
data, after which the table's folder can be read as plain Parquet. Concurrent writers are not supported.
"""

import json
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    floor,
    lit,
    monotonically_increasing_id,
    substring_index,
)
from pyspark.sql.types import StructType

from tradelake.operators.rows import empty_dataframe
from tradelake.session import durable_with_totals, new_checkpoint_path
from tradelake.sources.files import Folder, load_paths

FILE_COLUMN = "_file"
ROWS_PER_PIECE = 250_000

_CHUNK_COLUMN = "_piece"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableVersion:
    """Manifest of one table version. ``notes`` holds job progress, committed atomically with the data."""

    number: int = 0
    schema: dict | None = None
    partition_by: str | None = None
    folders: list[str] = field(default_factory=list)
    notes: dict[str, int] = field(default_factory=dict)


class VacuumResult(NamedTuple):
    """Counts of deleted paths and bytes. ``left`` lists unreferenced paths from earlier runs that were not deleted."""

    freed_paths: int
    freed_bytes: int
    left: list[str]


class StagedWrite(NamedTuple):
    """Uncommitted ``rows`` written to a ``load`` folder, with the aggregate ``totals`` computed during the write."""

    rows: DataFrame
    totals: list
    load: str


class Table:
    """A versioned table at ``path``, optionally partitioned by one date or integer column.

    Without a partition column, each write is treated as one partition. ``rebalance`` shuffles partitioned
    data into evenly sized files, which is unnecessary if the input was read from such files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        rebalance: bool = True,
    ):
        self.spark = spark
        self.rebalance = rebalance
        self.partition_by = partition_by
        self._folder = Folder(spark, path)
        self._newest = max(
            (
                int(name.removesuffix(".json"))
                for name in self._folder.names("_versions")
            ),
            default=0,
        )

    def version(self, number: int | None = None) -> TableVersion:
        """Return the given version (default: the latest). Version 0 is the table before its first write."""
        if number is None:
            number = self._newest
            while self._folder.exists(_get_version_path(number + 1)):
                number += 1
            self._newest = number
        return (
            TableVersion(
                **json.loads(self._folder.read_text(_get_version_path(number)))
            )
            if number
            else TableVersion()
        )

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.version().number > 0

    def is_empty(self) -> bool:
        """Return whether the table is missing or has no partitions."""
        return not self.version().folders

    def schema(self) -> StructType:
        """Return the schema of the latest version."""
        return self._schema(self.version())

    def partitions(self, since: int = 0) -> list[str]:
        """List non-null partition values as sorted strings, optionally only those written after version ``since``."""
        return sorted(
            {
                _parse_partition_value(folder)
                for folder in self._added(self.version(), since)
            }
            - {_NULL_PARTITION}
        )

    def partitions_of(self, df: DataFrame) -> list:
        """Return the distinct partition values in ``df``."""
        return [value for (value,) in df.select(self.partition_by).distinct().collect()]

    def read(self, partitions: Iterable | None = None, since: int = 0) -> DataFrame:
        """Read the table, optionally limited to the given partitions or to rows written after version ``since``."""
        version = self.version()
        folders = self._added(version, since)
        return self._scan(
            version,
            (
                folders
                if partitions is None
                else _filter_folders_by_partition(folders, partitions)
            ),
        )

    def read_with_files(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the table with each row's source file in ``FILE_COLUMN``, for use with ``get_source_files``."""
        version = self.version()
        folders = (
            version.folders
            if partitions is None
            else _filter_folders_by_partition(version.folders, partitions)
        )
        return self._scan(version, folders, with_file=True)

    def read_files(self, files: list[str]) -> DataFrame:
        """Read the given data files of the table."""
        return self._scan(self.version(), files)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._write(df, self.version(), kept=[], notes=None)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        self.replace_partitions(df, [])

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Iterable,
        notes: Mapping[str, int] | None = None,
    ) -> None:
        """Logically delete the given partitions and append ``df``, whose rows may belong to any partition."""
        version = self.version()
        replaced_folders = set(
            _filter_folders_by_partition(version.folders, partitions)
        )
        self._write(
            df,
            version,
            [folder for folder in version.folders if folder not in replaced_folders],
            notes,
        )

    def draft(self, df: DataFrame, *agg_exprs: Column) -> StagedWrite:
        """Stage ``df`` for the next version and compute aggregates. ``replace_files`` commits it without a rewrite."""
        load_dir = self._new_load(self.version())
        staged_df, totals = durable_with_totals(
            self._arranged(df),
            *agg_exprs,
            path=self._folder.url(load_dir),
            partition_by=self.partition_by,
        )
        return StagedWrite(staged_df, totals, load_dir)

    def replace_files(
        self,
        df: DataFrame,
        files: list[str],
        notes: Mapping[str, int] | None = None,
        draft: StagedWrite | None = None,
    ) -> None:
        """Logically delete the given files and append ``df`` and any staged ``draft``, retaining all other files."""
        version = self.version()
        replaced_files = set(files)
        affected_folders = {file.rpartition("/")[0] for file in replaced_files}
        paths = [
            path
            for folder in version.folders
            for path in (
                self._files(folder) if folder in affected_folders else [folder]
            )
        ]
        self._write(
            df,
            version,
            [path for path in paths if path not in replaced_files],
            notes,
            draft,
        )

    def fragmented_partitions(self, max_writes: int) -> list[str]:
        """Return the partitions that contain data from more than ``max_writes`` writes."""
        writes = {
            (_parse_partition_value(folder), _parse_version_number(folder))
            for folder in self.version().folders
        }
        return [
            name
            for name, count in Counter(name for name, _ in writes).items()
            if count > max_writes
        ]

    def unused_folders(self, retention: int = 0) -> list[str]:
        """List folders and files not referenced by the latest version or the ``retention`` versions before it."""
        return list(map(self._folder.url, self._unused(retention)))

    def reclaim(self, retention: int = 0) -> VacuumResult:
        """Vacuum the ``unused_folders`` written by this process. An interruption leaves the table intact.

        A job never deletes pre-existing data under a path it was given. Data written by earlier runs is
        therefore only reported, so the storage owner can expire it.
        """
        sizes = {path: self._folder.size(path) for path in self._unused(retention)}
        deleted_paths = {path for path in sizes if self._folder.free(path)}
        skipped_paths = [
            self._folder.url(path) for path in sizes if path not in deleted_paths
        ]
        return VacuumResult(
            len(deleted_paths),
            sum(sizes[path] for path in deleted_paths),
            skipped_paths,
        )

    def _unused(self, retention: int) -> list[str]:
        if retention < 0:
            raise ValueError("retention is a number of versions and cannot be negative")
        latest = self.version().number
        retained_versions = (
            self.version(number)
            for number in range(max(latest - retention, 0), latest + 1)
        )
        referenced_paths = {
            path for version in retained_versions for path in version.folders
        }
        ancestor_paths = {
            path.rsplit("/", depth)[0] for path in referenced_paths for depth in (1, 2)
        }

        def find_unused(path: str) -> list[str]:
            if path in referenced_paths:
                return []
            return (
                [unused for child in self._files(path) for unused in find_unused(child)]
                if path in ancestor_paths
                else [path]
            )

        return [
            path
            for load_dir in self._folder.names("")
            if load_dir.startswith("load=v")
            for path in find_unused(load_dir)
        ]

    def _files(self, folder: str) -> list[str]:
        return [f"{folder}/{name}" for name in self._folder.names(folder)]

    def _added(self, version: TableVersion, since: int) -> list[str]:
        return [
            folder
            for folder in version.folders
            if _parse_version_number(folder) > since
        ]

    def _schema(self, version: TableVersion) -> StructType:
        if version.schema is None:
            raise FileNotFoundError(f"no table has been written at {self._folder.root}")
        return StructType.fromJson(version.schema)

    def _scan(
        self, version: TableVersion, paths: list[str], with_file: bool = False
    ) -> DataFrame:
        schema = self._schema(version)
        if paths:
            df = load_paths(
                self.spark,
                map(self._folder.url, paths),
                schema=schema,
                basePath=self._folder.root,
            )
            file_col = substring_index(
                "_metadata.file_path", "/", -3 if version.partition_by else -2
            )
        else:
            df = empty_dataframe(self.spark, schema)
            file_col = lit("")
        return df.select(*schema.names, *[file_col.alias(FILE_COLUMN)] * with_file)

    def _write(
        self,
        df: DataFrame,
        base_version: TableVersion,
        kept: list[str],
        notes: Mapping[str, int] | None,
        draft: StagedWrite | None = None,
    ) -> None:
        if (
            kept
            and not get_column_types(df.schema).items()
            >= get_column_types(self._schema(base_version)).items()
        ):
            raise ValueError(
                f"new rows must have the columns of the table at {self._folder.root}"
            )
        if kept and self.partition_by != base_version.partition_by:
            raise ValueError(
                f"the table at {self._folder.root} is partitioned by {base_version.partition_by}"
            )
        version_number = base_version.number + 1
        load_dir, mode = (
            (draft.load, "append") if draft else (self._new_load(base_version), "error")
        )
        df = self._arranged(df)
        df.write.parquet(self._folder.url(load_dir), mode, self.partition_by)
        new_folders = (
            self._partition_folders(load_dir) if self.partition_by else [load_dir]
        )
        notes = {**base_version.notes, **(notes or {})}
        version = TableVersion(
            version_number,
            df.schema.jsonValue(),
            self.partition_by,
            kept + new_folders,
            notes,
        )
        self._folder.create_text(
            _get_version_path(version_number), json.dumps(asdict(version))
        )

    def _new_load(self, base_version: TableVersion) -> str:
        return self._folder.new_name(f"load=v{base_version.number + 1}")

    def _arranged(self, df: DataFrame) -> DataFrame:
        if self.partition_by and self.rebalance:
            # Rebalancing writes a small partition as one file and splits a large one across many tasks.
            df = df.hint(
                "rebalance",
                self.partition_by,
                *[_CHUNK_COLUMN] * (_CHUNK_COLUMN in df.columns),
            )
        return df.drop(_CHUNK_COLUMN)

    def _partition_folders(self, load_dir: str) -> list[str]:
        return [
            f"{load_dir}/{name}" for name in self._folder.names(load_dir) if "=" in name
        ]


def materialize(
    df: DataFrame,
    path: str | None = None,
    partition_by: str | None = None,
    view: str | None = None,
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back, optionally registering a temp view.

    Superseded data is vacuumed. If no path is given, the table is written to a new shared checkpoint path.
    """
    spark = df.sparkSession
    table = Table(spark, path or new_checkpoint_path(spark, "table"), partition_by)
    table.replace(df)
    if table.version().number > 1:
        table.reclaim()
    materialized_df = table.read()
    if view:
        materialized_df.createOrReplaceTempView(view)
    return materialized_df


def with_chunk_ids(df: DataFrame, fan_out: int = 1) -> DataFrame:
    """Assign a chunk ID per ``ROWS_PER_PIECE`` rows so writes can be split across tasks. The ID is not persisted.

    On its own, Spark never splits the rows that one task read for a partition, and the write task sorts them all.
    The input must come directly from a file scan so that a retried task sees the rows in the same order.
    If each row will be written ``fan_out`` times, it counts that many times toward the chunk size.
    """
    position_in_task = monotonically_increasing_id() % 2**33
    return df.withColumn(
        _CHUNK_COLUMN, floor(position_in_task * fan_out / ROWS_PER_PIECE)
    )


def get_source_files(df: DataFrame) -> list[str]:
    """Return the sorted, distinct source files of rows read with ``Table.read_with_files``."""
    return sorted(name for (name,) in df.select(FILE_COLUMN).distinct().collect())


def get_column_types(schema: StructType) -> dict[str, str]:
    """Map column names to types, for comparing schemas regardless of column order and nullability."""
    return {column.name: column.dataType.simpleString() for column in schema}


def _get_version_path(number: int) -> str:
    return f"_versions/{number:08d}.json"


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2].partition("/")[0]


def _parse_version_number(folder: str) -> int:
    return int(folder.removeprefix("load=v").partition("-")[0])


def _filter_folders_by_partition(folders: list[str], partitions: Iterable) -> list[str]:
    partition_values = {
        _NULL_PARTITION if value is None else str(value) for value in partitions
    }
    return [
        folder
        for folder in folders
        if _parse_partition_value(folder) in partition_values
    ]
