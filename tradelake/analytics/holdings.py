"""Wallet holdings and position history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    get,
    lag,
    lead,
    max_by,
    min_by,
    posexplode,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tradelake.functions.fills import fill_value
from tradelake.functions.money import sum_where
from tradelake.models.staging import stage_positions
from tradelake.operators.rows import union_by_name, deduplicate_fills

TRACKED_COLUMNS = ("size", "entry_price", "leverage")


def position_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each position, tracking size, entry price and leverage across snapshots.

    ``valid_to`` is exclusive: the first snapshot date on which a version no longer applies. Dates with no
    snapshot for any trader do not end a version.
    """
    calendar = (
        snapshots.select(sort_array(collect_set("date")).alias("days"))
        .select("days", posexplode("days").alias("day_number", "snapshot_date"))
        .select(
            "day_number",
            "snapshot_date",
            get("days", col("day_number") + 1).alias("next_date"),
        )
    )
    position_window = Window.partitionBy("trader", "market").orderBy("day_number")
    has_previous = (
        lag("day_number").over(position_window).eqNullSafe(col("day_number") - 1)
    )
    has_next = (
        lead("day_number").over(position_window).eqNullSafe(col("day_number") + 1)
    )
    is_unchanged = has_previous & (
        lag(struct(*TRACKED_COLUMNS)).over(position_window) == struct(*TRACKED_COLUMNS)
    )
    ends_as = (
        when(col("next_date").isNull(), "current")
        .when(has_next, "changed")
        .otherwise("closed")
    )
    return (
        stage_positions(snapshots)
        .join(broadcast(calendar), "snapshot_date")
        .withColumns(
            {
                "is_new": ~is_unchanged,
                "starts_as": when(has_previous, "changed").otherwise("opened"),
                "ends_as": ends_as,
            }
        )
        .withColumn("version", count_if("is_new").over(position_window))
        .groupBy("trader", "market", "version")
        .agg(
            F.min("snapshot_date").alias("valid_from"),
            max_by("next_date", "day_number").alias("valid_to"),
            *(F.max(column).alias(column) for column in TRACKED_COLUMNS),
            min_by("starts_as", "day_number").alias("starts_as"),
            max_by("ends_as", "day_number").alias("ends_as"),
        )
        .drop("version")
    )


def trader_profile(
    fills: DataFrame, positions: DataFrame, balances: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return one row per wallet summarizing its fills and one snapshot each of positions, balances and accounts.

    The four inputs are unioned and aggregated once, which takes one shuffle instead of three outer joins.
    """
    deduped_fills = deduplicate_fills(
        fills, "coin", "asset_class", "timestamp", fill_value().alias("value")
    )
    coin_stats = deduped_fills.groupBy(col("address").alias("user"), "coin").agg(
        count("*").alias("fills"),
        *(
            sum_where(col("asset_class") == asset_class, col("value")).alias(
                asset_class
            )
            for asset_class in ("perp", "spot")
        ),
        F.max("timestamp").alias("timestamp"),
    )
    source_dfs = [
        coin_stats,
        positions.select("user", "notional"),
        accounts.select("user", "account_value"),
        balances.select("user", "entry_value"),
    ]
    coin_sort_key = when(col("fills").isNotNull(), struct(-col("fills"), "coin"))
    return (
        union_by_name(source_dfs)
        .groupBy(col("user").alias("trader"))
        .agg(
            zeroifnull(F.sum("fills")).alias("fill_count"),
            zeroifnull(F.sum("perp")).alias("perp_volume_usd"),
            zeroifnull(F.sum("spot")).alias("spot_volume_usd"),
            F.max("timestamp").alias("last_trade_at"),
            F.min(coin_sort_key)["coin"].alias("top_coin"),
            count("notional").alias("open_positions"),
            zeroifnull(F.sum(F.abs("notional"))).alias("gross_notional"),
            F.max("account_value").alias("largest_account_value"),
            count("entry_value").alias("tokens_held"),
            zeroifnull(F.sum("entry_value")).alias("spot_entry_value"),
        )
    )
