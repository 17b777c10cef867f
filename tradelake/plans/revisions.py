"""Upsert corrected and recovered fills into the fills table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit, nullif, when

from tradelake.functions.fills import fill_value
from tradelake.functions.money import cast_decimals_to_double
from tradelake.functions.utc import utc_day
from tradelake.models.staging import STAGED_FILL_KEY
from tradelake.operators.merge import merge_into
from tradelake.operators.ranking import latest_per_key
from tradelake.operators.rows import FILL_KEY, deduplicate_by_key
from tradelake.sources.table import Table

REQUIRED_COLUMNS = ("trade_id", "address", "timestamp")


def build_base_fills(fills: DataFrame) -> DataFrame:
    """Deduplicate raw fills to build the base table that revisions are merged into."""
    return _to_target_schema(
        deduplicate_by_key(fills, FILL_KEY).withColumn(
            "revision_id", lit(None).cast("long")
        )
    )


def rejection_reason() -> Column:
    """Why a revision cannot be placed, such as 'null address, null timestamp'; null if it can."""
    errors = (when(col(name).isNull(), f"null {name}") for name in REQUIRED_COLUMNS)
    return nullif(concat_ws(", ", *errors), lit(""))


def apply_revisions(revisions: DataFrame, fills: Table, quarantine: Table) -> None:
    """Upsert the latest valid revision of each fill and quarantine invalid revisions.

    An applied revision is only overwritten by a newer one, so batches can be replayed or arrive out of order.
    """
    validated = revisions.withColumn("reason", rejection_reason())
    merge_into(
        quarantine,
        validated.filter(col("reason").isNotNull()).distinct(),
        ["revision_id"],
    )

    valid_revisions = _to_target_schema(validated.filter(col("reason").isNull()))
    applied_revisions = (
        fills.read()
        .select(*STAGED_FILL_KEY, col("revision_id").alias("applied_id"))
        .dropna()
    )
    updates = (
        latest_per_key(valid_revisions, STAGED_FILL_KEY, col("revision_id"))
        .join(applied_revisions, list(STAGED_FILL_KEY), "left")
        .filter(col("applied_id").isNull() | (col("revision_id") > col("applied_id")))
        .drop("applied_id")
    )
    merge_into(fills, updates, STAGED_FILL_KEY)


def _to_target_schema(df: DataFrame) -> DataFrame:
    return cast_decimals_to_double(
        df.select(
            "trade_id",
            col("address").alias("trader"),
            "coin",
            "side",
            "price",
            "size",
            fill_value().alias("volume_usd"),
            "realized_pnl",
            "fee",
            "timestamp",
            utc_day().alias("trade_date"),
            "revision_id",
        )
    )
