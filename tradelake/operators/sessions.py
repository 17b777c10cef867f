"""Sessionize events by an inactivity gap.

Events in the same gap-sized time bucket always belong to one session. They are pre-aggregated to one span
per bucket, so the window that merges spans scales with the time range rather than a key's event count.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from tradelake.functions.utc import bucket_start, shift_timestamp


def activity_spans(
    events: DataFrame, keys: Sequence[str], gap: timedelta, *aggregates: Column
) -> DataFrame:
    """Return one row per key and time ``bucket``, with ``started_at``, ``ended_at`` and the given aggregates."""
    return events.groupBy(*keys, bucket_start("timestamp", gap).alias("bucket")).agg(
        F.min("timestamp").alias("started_at"),
        F.max("timestamp").alias("ended_at"),
        *aggregates
    )


def with_session(spans: DataFrame, keys: Sequence[str], gap: timedelta) -> DataFrame:
    """Add a ``session`` number per key. Spans that overlap or are at most ``gap`` apart share a session."""
    window = Window.partitionBy(*keys).orderBy("started_at")
    prev_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = coalesce(
        col("started_at") > shift_timestamp(prev_max_end, gap), lit(True)
    )
    return spans.withColumn("session", is_new_session).withColumn(
        "session", count_if("session").over(window)
    )
