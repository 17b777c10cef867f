"""Freshness and completeness checks for the raw datasets."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    timestamp_millis,
    unix_millis,
    when,
    zeroifnull,
)

from tradelake.functions.utc import (
    HOUR,
    MILLISECOND,
    date_sequence,
    instant,
    utc_day,
    utc_midnight,
)
from tradelake.operators.rows import union_by_name
from tradelake.session import checkpoint


def freshness(
    datasets: Mapping[str, DataFrame],
    check_times: Sequence[datetime],
    warn_hours: float,
    error_hours: float,
) -> DataFrame:
    """Return each dataset's freshness status at each check time, based on the age of its latest row.

    Empty datasets get the ``error`` status. Snapshots have no event time column, so midnight UTC
    at the start of their latest date is used instead.
    """

    def get_latest_event_time(name: str) -> DataFrame:
        event_time = _event_time(datasets[name])
        latest_event_time = (
            utc_midnight(F.max("date")) if event_time is None else F.max(event_time)
        )
        return datasets[name].select(
            lit(name).alias("source"), latest_event_time.alias("newest_at")
        )

    age_hours = (unix_millis("checked_at") - unix_millis("newest_at")) / (
        HOUR // MILLISECOND
    )
    status = (
        when(age_hours.isNull() | (age_hours > error_hours), "error")
        .when(age_hours > warn_hours, "warn")
        .otherwise("pass")
    )
    return (
        union_by_name(map(get_latest_event_time, datasets))
        .select(
            "source",
            explode(array(*map(instant, check_times))).alias("checked_at"),
            "newest_at",
        )
        .withColumns({"age_hours": age_hours, "status": status})
    )


def completeness(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Count total and late-arriving rows per dataset for every day in the datasets' combined date range."""

    def count_rows_by_date(name: str) -> DataFrame:
        event_time = _event_time(datasets[name])
        is_late = (
            lit(False) if event_time is None else utc_day(event_time) < col("date")
        )
        counts = (
            datasets[name]
            .groupBy("date")
            .agg(count("*").alias("rows"), count_if(is_late).alias("late"))
        )
        return counts.withColumn("dataset", lit(name))

    counts = checkpoint(union_by_name(map(count_rows_by_date, datasets)))
    date_spine = counts.select(
        explode(date_sequence(F.min("date"), F.max("date"))).alias("date")
    ).select(explode(lit(list(datasets))).alias("dataset"), "date")
    timestamped_datasets = [
        name for name, df in datasets.items() if _event_time(df) is not None
    ]
    date_with_data = when(col("rows").isNotNull(), col("date"))
    last_date_with_data = F.max(date_with_data).over(
        Window.partitionBy("dataset").orderBy("date")
    )
    return date_spine.join(counts, ["dataset", "date"], "left").select(
        "dataset",
        "date",
        zeroifnull("rows").alias("row_count"),
        when(col("dataset").isin(timestamped_datasets), zeroifnull("late")).alias(
            "late_rows"
        ),
        datediff("date", last_date_with_data).cast("long").alias("days_since_data"),
    )


def _event_time(df: DataFrame) -> Column | None:
    if "timestamp" in df.columns:
        return col("timestamp")
    return timestamp_millis("block_time_ms") if "block_time_ms" in df.columns else None
