"""File operations missing from Spark's readers and writers, for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Directories created by this process. Deletion is restricted to these.
_own_folders: set[str] = set()


def load_paths(
    spark: SparkSession, paths: Iterable[str], format: str = "parquet", **options
) -> DataFrame:
    """Load multiple files or directories, escaping glob characters in their paths.

    Spark launches one listing task per path, and the overhead exceeds the cost of the listing itself.
    Unless already configured, the session's listing parallelism is set to one task per core.
    """
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
    if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None:
        spark.conf.set(_LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism)
    return spark.read.load(escaped_paths, format, **options)


class Folder:
    """A directory on a Hadoop file system. Methods take paths relative to its root."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._jvm = spark._jvm
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._new_path(self.root).getFileSystem(self._settings)

    def url(self, rel_path: str) -> str:
        """Return the full path for use with Spark's readers and writers."""
        return f"{self.root}/{rel_path}"

    def qualified_root(self) -> str:
        """Return the fully qualified root URI, including the scheme that non-Spark tools require."""
        return self._system.makeQualified(self._new_path(self.root)).toString()

    def exists(self, rel_path: str = "") -> bool:
        """Return whether a file or directory exists at the path."""
        return self._system.exists(self._path(rel_path))

    def create(self, rel_path: str = "") -> None:
        """Create a directory and its parents if they do not exist."""
        self._system.mkdirs(self._path(rel_path))

    def names(self, rel_path: str) -> list[str]:
        """List sorted entry names, excluding those Spark treats as hidden. A missing directory has no entries."""
        if not self.exists(rel_path):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(rel_path))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self, rel_path: str) -> int:
        """Return the size of a file or directory in bytes."""
        return self._system.getContentSummary(self._path(rel_path)).getLength()

    def parquet_columns(
        self, rel_path: str = "", name_filter: Callable[[str], bool] | None = None
    ) -> str:
        """Return the schema from a Parquet file's footer, or an empty string if no file is found.

        For a directory, use the last file whose name passes ``name_filter``.
        """
        if not self.exists(rel_path):
            return ""
        status = self._system.getFileStatus(self._path(rel_path))
        if status.isDirectory():
            names = filter(name_filter, reversed(self.names(rel_path)))
            return next(
                filter(
                    None, (self.parquet_columns(f"{rel_path}/{name}") for name in names)
                ),
                "",
            )
        parquet = self._jvm.org.apache.parquet.hadoop
        reader = parquet.ParquetFileReader.open(
            parquet.util.HadoopInputFile.fromStatus(status, self._settings)
        )
        try:
            return reader.getFileMetaData().getSchema().toString()
        finally:
            reader.close()

    def read_text(self, rel_path: str) -> str:
        """Read a small text file into a string."""
        stream = self._system.open(self._path(rel_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, rel_path: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._path(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, rel_path)

    def move(self, src: str, dst: str) -> None:
        """Rename a file or directory, raising ``FileExistsError`` if the destination exists."""
        dst_path = self._path(dst)
        if self._system.exists(dst_path):
            raise FileExistsError(self.url(dst))
        self._system.mkdirs(dst_path.getParent())
        if not self._system.rename(self._path(src), dst_path):
            raise OSError(f"could not move {self.url(src)} to {self.url(dst)}")

    def new_name(self, prefix: str) -> str:
        """Generate a unique subdirectory name and register it so this process can later delete it with ``free``."""
        name = f"{prefix}-{uuid.uuid4().hex[:16]}"
        _own_folders.add(self.url(name))
        return name

    def free(self, rel_path: str) -> bool:
        """Delete a path and return whether it was deleted.

        Only paths within a subdirectory that this process registered through ``new_name`` are deleted.
        """
        top_dir, *subpath_parts = rel_path.split("/")
        is_owned = self.url(top_dir) in _own_folders and ".." not in subpath_parts
        return is_owned and self._system.delete(self._path(rel_path), True)

    def scratch(self) -> str:
        """Create a subdirectory that is deleted on application exit and return its full path."""
        name = f"scratch-{uuid.uuid4().hex}"
        self.create(name)
        self._system.deleteOnExit(self._path(name))
        return self.url(name)

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Yield the name of a new hidden staging directory, which is deleted when the ``with`` block exits."""
        name = f"_staging-{uuid.uuid4().hex}"
        self.create(name)
        try:
            yield name
        finally:
            self._system.delete(self._path(name), True)

    def _path(self, rel_path: str):
        return self._new_path(self.url(rel_path))
