"""Match the taker and maker sides of trades, which may arrive days apart."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tradelake.functions.utc import utc_day
from tradelake.operators.merge import near_keys_of
from tradelake.operators.rows import (
    FILL_KEY,
    lookup_join,
    deduplicate_by_key,
    union_by_name,
)
from tradelake.session import checkpoint
from tradelake.sources.table import Table, get_source_files

TRADE_TERM_COLUMNS = ("coin", "timestamp", "price", "size")
SIDE_COLUMNS = (*FILL_KEY, "crossed", "fee", *TRADE_TERM_COLUMNS)


def join_trade_sides(fills: DataFrame) -> DataFrame:
    """Return one row per taker-maker pair of a trade, using the taker's trade terms. A missing side is null.

    This is a full outer join, implemented as an inner join plus an anti join because Spark can split
    skewed keys across tasks for those join types.
    """
    is_taker = col("crossed")
    is_maker = ~col("crossed")
    sides = deduplicate_by_key(fills, FILL_KEY).withColumns(
        {
            "taker": when(is_taker, col("address")),
            "maker": when(is_maker, col("address")),
            "taker_fee": when(is_taker, col("fee")),
            "maker_fee": when(is_maker, col("fee")),
        }
    )
    takers = sides.filter(is_taker).drop("maker", "maker_fee")
    makers = sides.filter(is_maker).select("trade_id", "maker", "maker_fee")
    opposite_side_keys = fills.select("trade_id", is_maker.alias("crossed")).distinct()
    trades = union_by_name(
        [
            takers.join(makers, "trade_id"),
            lookup_join(
                sides, opposite_side_keys, ["trade_id", "crossed"], "left_anti"
            ),
        ]
    )
    return trades.select(
        "trade_id",
        "taker",
        "maker",
        *TRADE_TERM_COLUMNS,
        "taker_fee",
        "maker_fee",
        utc_day().alias("trade_date")
    )


def absorb_sides(trades: Table, batch: DataFrame) -> None:
    """Match a batch of fills with stored trade sides and upsert the result. The table is the only state needed."""
    if trades.is_empty():
        trades.replace(join_trade_sides(batch))
        return
    batch = checkpoint(batch)
    trade_ids = batch.select("trade_id").distinct()
    candidate_trades = trades.read_with_files().filter(
        near_keys_of(batch, "trade_id", utc_day())
    )
    affected_files = get_source_files(
        lookup_join(candidate_trades, trade_ids, ["trade_id"], "left_semi")
    )
    stored_trades = trades.read_files(affected_files)
    affected_trades, unchanged_trades = (
        lookup_join(stored_trades, trade_ids, ["trade_id"], how)
        for how in ("left_semi", "left_anti")
    )
    rematched_trades = join_trade_sides(
        union_by_name([batch, _unpivot_trades_to_fills(affected_trades)])
    )
    trades.replace_files(
        union_by_name([rematched_trades, unchanged_trades]), affected_files
    )


def _unpivot_trades_to_fills(trades: DataFrame) -> DataFrame:
    """Unpivot stored trades into fills. Matched makers inherit the taker's trade terms, which take precedence."""
    sides = trades.unpivot(
        ["trade_id", *TRADE_TERM_COLUMNS, "taker_fee", "maker_fee"],
        ["taker", "maker"],
        "role",
        "address",
    ).dropna(subset="address")
    is_taker = col("role") == "taker"
    fee = when(is_taker, col("taker_fee")).otherwise(col("maker_fee"))
    return sides.withColumns({"crossed": is_taker, "fee": fee}).select(*SIDE_COLUMNS)
