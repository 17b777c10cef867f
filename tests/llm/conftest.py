import pytest


@pytest.fixture(autouse=True, scope="package")
def few_tasks(spark):
    """Limit small test inputs to two tasks, since each task of these operators starts a Python worker."""
    spark.conf.set("spark.sql.leafNodeDefaultParallelism", "2")
    yield
    spark.conf.unset("spark.sql.leafNodeDefaultParallelism")


@pytest.fixture
def shuffled_joins(settings, monkeypatch):
    """Disable single-task and broadcast optimizations so every intermediate table is treated as large."""
    monkeypatch.setattr("tradelake.llm.storage.ONE_TASK_BYTES", -1)
    monkeypatch.setattr("tradelake.llm.storage.BROADCAST_BYTES", -1)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
