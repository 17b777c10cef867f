"""Staging layer that conforms raw fills and position snapshots to the warehouse schema and keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tradelake.functions.fills import exact_fill_value
from tradelake.functions.names import snapshot_sort_key
from tradelake.functions.utc import utc_day
from tradelake.operators.ranking import latest_per_key
from tradelake.operators.rows import FILL_KEY, deduplicate_by_key

STAGED_FILL_KEY = ("trade_id", "trader")

# Output columns of the two staging tables.
STAGED_FILL_COLUMNS = (
    "trade_id tx_hash trader coin base_symbol quote_symbol side direction price size volume_usd "
    "realized_pnl fee fee_token start_position is_liquidation liquidation_method liquidation_mark_px "
    "crossed builder timestamp trade_date partition_date"
).split()
STAGED_POSITION_COLUMNS = (
    "trader market size notional entry_price liquidation_price leverage_type leverage funding_pnl "
    "account_value account_mode snapshot_date"
).split()


def conform_fills(fills: DataFrame) -> DataFrame:
    """Map raw fills to the staging schema without deduplicating.

    Volume, PnL and fee keep exact precision because they are summed downstream. Other amounts are cast to double.
    """
    double_cols = ("price", "size", "start_position", "liquidation_mark_px")
    return (
        fills.withColumns({"volume_usd": exact_fill_value(), "trade_date": utc_day()})
        .withColumns({name: col(name).cast("double") for name in double_cols})
        .withColumnsRenamed({"address": "trader", "date": "partition_date"})
        .select(*STAGED_FILL_COLUMNS)
    )


def stage_fills(fills: DataFrame) -> DataFrame:
    """Deduplicate fills to one staged row per trade and trader, keeping both sides of each trade."""
    return conform_fills(deduplicate_by_key(fills, FILL_KEY))


def stage_positions(snapshots: DataFrame) -> DataFrame:
    """Return the latest record for each position and day.

    Deduplication is per position, so a position closed between two snapshots on the same day is retained.
    """
    return (
        latest_per_key(snapshots, ["date", "user", "market"], snapshot_sort_key())
        .withColumnsRenamed({"user": "trader", "date": "snapshot_date"})
        .select(*STAGED_POSITION_COLUMNS)
    )
