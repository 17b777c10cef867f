"""Partition discovery and scans for a lake of date-partitioned Parquet files."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    replace,
    substring_index,
    url_decode,
)
from pyspark.sql.types import StructType

from tradelake.functions.names import parse_market_dex
from tradelake.operators.rows import empty_dataframe, union_by_name
from tradelake.session import run_in_parallel
from tradelake.sources.catalog import DATASETS, Dataset, Source, find_dataset
from tradelake.sources.files import Folder, load_paths
from tradelake.sources.schemas import resolve_read_schema
from tradelake.sources.table import Table

# Name prefix of every data file written by Spark.
_SPARK_FILE_PREFIX = "part-"
# Maximum number of path segments below the root, as in by_dex/{dex}/fills/perp/all/{load}/{day}/{file}.
_MAX_PATH_DEPTH = 8


class Location(NamedTuple):
    """A date-partitioned directory relative to the lake root, and its venue if it is venue-specific."""

    folder: str
    dex: str | None = None


class _PartitionGroup(NamedTuple):
    """Date partitions of one location. ``served`` lists the venues read from other locations for those dates."""

    location: Location
    paths: tuple[str, ...]
    served: frozenset[str]


class Lake:
    """A view of a lake filtered by a ``Source``. Missing dates, venues and subsets are not errors."""

    def __init__(self, spark: SparkSession, source: Source):
        self.spark = spark
        self.source = source
        self.files = Folder(spark, source.root)

    def exists(self) -> bool:
        """Return whether the root is a lake: a directory that contains ``global`` or ``by_dex``, or is empty."""
        names = self.files.names("")
        return (
            "global" in names
            or "by_dex" in names
            or (not names and self.files.exists())
        )

    def dexes(self) -> list[str]:
        """List the selected venues that have a directory in the lake."""
        selected_dexes = self.source.dexes
        return [
            dex
            for dex in self.files.names("by_dex")
            if selected_dexes is None or dex in selected_dexes
        ]

    def locations(self, dataset: Dataset, subset: str = "all") -> list[Location]:
        """List a dataset's existing locations: the global directory and those of the selected venues."""
        candidates = (
            [Location(dataset.global_folder.format(subset=subset))]
            if dataset.global_folder
            else []
        )
        if dataset.dex_folder:
            candidates += [
                Location(dataset.dex_folder.format(dex=dex, subset=subset), dex)
                for dex in self.dexes()
            ]
        return [
            location for location in candidates if self.files.exists(location.folder)
        ]

    def folders(self, datasets: Sequence[str]) -> dict[str, str]:
        """Map each directory of the given datasets, across all subsets, to its dataset name.

        A venue filter excludes the global directories, since their files contain all venues.
        """
        return {
            location.folder: name
            for name in datasets
            for subset in find_dataset(name).subsets
            for location in self.locations(find_dataset(name), subset)
            if location.dex or self.source.dexes is None
        }

    def days(self, folder: str) -> dict[date, list[str]]:
        """Map each selected date, in order, to its partition paths. Pruned partitions are never listed or opened."""
        if self.files.exists(f"{folder}/_versions"):
            # A mirror stores each directory as a versioned table that tracks the current paths of each partition.
            partition_dirs = Table(self.spark, self.files.url(folder)).version().folders
        else:
            partition_dirs = [
                name for name in self.files.names(folder) if name.startswith("date=")
            ]
        paths_by_date = defaultdict(list)
        for day, name in sorted(
            (date.fromisoformat(name.rpartition("=")[2]), name)
            for name in partition_dirs
        ):
            if self.source.covers(day):
                paths_by_date[day].append(f"{folder}/{name}")
        return paths_by_date

    def day_folders(self, *folders: str) -> list[str]:
        """Return the full paths of the selected date partitions under ``folders``."""
        return [
            self.files.url(path)
            for folder in folders
            for paths in self.days(folder).values()
            for path in paths
        ]

    def scan(
        self,
        dataset: Dataset,
        subset: str = "all",
        file_names: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read a superset of a dataset's rows using its declared schema. Columns missing from older files are null.

        Many rows are duplicated across locations, and any location may be missing dates or venues. Each
        (venue, date) pair is read from exactly one location. With a venue filter, the most specific per-venue
        locations take priority. Otherwise the global location does, since only it is guaranteed to contain
        every venue. The caller must filter out extra rows read from a broader location. Pass ``file_names``
        to skip opening other files.
        """

        def should_read_file(name: str) -> bool:
            return (
                file_names is None
                or name in file_names
                or name.startswith(_SPARK_FILE_PREFIX)
            )

        search_paths = self._routes(dataset, subset)
        groups = list(
            dict.fromkeys(
                group
                for locations in search_paths
                for group in self._each_day_once(locations)
            )
        )
        boundary_paths = {
            path for group in groups for path in (group.paths[0], group.paths[-1])
        }
        schema = resolve_read_schema(
            dataset.schema,
            (
                self.files.parquet_columns(path, should_read_file)
                for path in boundary_paths
            ),
        )
        scans = run_in_parallel(
            self.spark, lambda group: self._scan(group, schema, file_names), groups
        )
        return union_by_name(scans) if scans else empty_dataframe(self.spark, schema)

    def _routes(self, dataset: Dataset, subset: str) -> list[list[Location]]:
        """Return the candidate locations for each asset class of a dataset, in priority order."""
        raw_fills = DATASETS["fills"]
        if dataset is raw_fills:
            return [
                self.locations(raw_fills) + self.locations(DATASETS[name])
                for name in ("spot_fills", "perp_fills")
            ]
        candidates = self.locations(dataset, subset)
        if dataset.asset_class:
            candidates += (
                self.locations(dataset) if subset != "all" else []
            ) + self.locations(raw_fills)
        return [
            sorted(
                candidates,
                key=lambda location: bool(location.dex) == (self.source.dexes is None),
            )
        ]

    def _each_day_once(
        self, locations: Sequence[Location]
    ) -> Iterator[_PartitionGroup]:
        covered_dates: set[date] = set()
        covered_dexes: dict[date, set[str]] = defaultdict(set)
        for location in locations:
            groups = defaultdict(list)
            for day, paths in self.days(location.folder).items():
                if day in covered_dates or location.dex in covered_dexes[day]:
                    continue
                groups[frozenset(() if location.dex else covered_dexes[day])] += paths
                covered_dexes[day].add(location.dex)
                if not location.dex or covered_dexes[day] == set(
                    self.source.dexes or ()
                ):
                    covered_dates.add(day)
            yield from (
                _PartitionGroup(location, tuple(paths), excluded_dexes)
                for excluded_dexes, paths in groups.items()
            )

    def _scan(
        self,
        group: _PartitionGroup,
        schema: StructType,
        file_names: Sequence[str] | None,
    ) -> DataFrame:
        base_path = self.files.url(group.location.folder)
        df = load_paths(
            self.spark,
            map(self.files.url, group.paths),
            schema=schema,
            basePath=base_path,
        )
        physical_name = decode_path(col("_metadata.file_name"))
        if file_names is not None:
            df = df.filter(
                physical_name.isin(list(file_names))
                | physical_name.startswith(_SPARK_FILE_PREFIX)
            )
        if "file_name" in schema.names:
            # Mirrored files have Spark-generated names, so prefer the original name stored in the column.
            df = df.withColumn("file_name", coalesce("file_name", physical_name))
        if group.location.dex and "dex" in schema.names:
            df = df.withColumn("dex", lit(group.location.dex))
        if group.served:
            df = df.filter(~venue_column(df, self.source).isin(sorted(group.served)))
        return df.select(*schema.names)


def venue_column(df: DataFrame, source: Source) -> Column:
    """Return the ``dex`` column if present, otherwise the venue parsed from ``market``."""
    return col("dex") if "dex" in df.columns else parse_market_dex(source.native_dex)


def decode_path(encoded_path: Column) -> Column:
    """URL-decode a path or file name from Spark's file metadata, preserving literal '+' characters."""
    return url_decode(replace(encoded_path, lit("+"), lit("%2B")))


def partition_columns_from_path() -> dict[str, Column]:
    """Extract the ``folder`` and ``date`` columns from each row's input file path.

    This is evaluated per row, so the path is truncated to its trailing segments before regex matching.
    """
    partition_dir = substring_index(
        substring_index("_metadata.file_path", "/", -2), "/", 1
    )
    path_suffix = substring_index("_metadata.file_path", "/", -_MAX_PATH_DEPTH)
    base_path = substring_index(substring_index(path_suffix, "/date=", 1), "/load=", 1)
    folder = regexp_extract(
        base_path, "(?:^|/)((?:global/(?:fills|candles|snapshots)|by_dex)/.+)", 1
    )
    return {
        "folder": decode_path(folder),
        "date": substring_index(partition_dir, "=", -1).cast("date"),
    }
