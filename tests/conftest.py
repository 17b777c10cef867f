import itertools
import os

import pytest

from tests.awkward import write_edge_case_tables
from tradelake.session import build_session
from tradelake.sources.files import Folder

JVM_OPTIONS = (
    # Test inputs are too small to benefit from the optimizing JIT compiler.
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
)


@pytest.fixture(scope="session")
def spark():
    """Create a Spark session in a non-UTC time zone with DST to expose time zone dependencies."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        # Skip checksum files to halve the number of files per write.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for the duration of the test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(settings):
    """Disable partition coalescing and automatic broadcast joins so small inputs execute like large ones."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def interrupt(monkeypatch):
    """Return a function that makes ``Folder.move`` fail once after a given number of calls.

    Every table commit and lake delivery ends with a file or directory move.
    """
    original_move = Folder.move

    def fail_after(num_moves: int) -> None:
        attempts = itertools.count()

        def failing_move(folder: Folder, src: str, dst: str) -> None:
            if next(attempts) == num_moves:
                raise InterruptedError("job killed")
            original_move(folder, src, dst)

        monkeypatch.setattr(Folder, "move", failing_move)

    return fail_after


@pytest.fixture(scope="session")
def sample_tables():
    """Return the directory of the medium-sized sample tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_tables():
    """Return the directory of the largest sample tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    """Write small edge-case tables with many ties, duplicates and invalid values, and return their directory."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sample_tables", "awkward_tables"])
def tables(request):
    """Parametrize a test over the sample and edge-case table directories."""
    return request.getfixturevalue(request.param)
