"""Column expressions for the notional value and position impact of raw fills."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

from tradelake.functions.money import exact_product


def fill_value() -> Column:
    """Return notional value (price * size) as a double, for display-only totals."""
    return col("price").cast("double") * col("size").cast("double")


def exact_fill_value() -> Column:
    """Return notional value (price * size) as an exact decimal."""
    return exact_product(col("price"), col("size"))


def apply_side_sign(amount: Column) -> Column:
    """Return ``amount`` for a buy and ``-amount`` for any other side."""
    return when(col("side") == "buy", amount).otherwise(-amount)


def end_position() -> Column:
    """Return the signed position after the fill."""
    return col("start_position") + apply_side_sign(col("size"))


def get_subset_filters(asset_class: str) -> dict[str, Column]:
    """Return the filter predicate for each lake subset of 'perp' or 'spot' fills. Subsets overlap."""
    predicates = {"all": lit(True), "builder_fills": col("builder").isNotNull()}
    if asset_class == "perp":
        predicates |= {
            "liquidations": col("is_liquidation"),
            "adl": col("direction") == "Auto-Deleveraging",
            "twap_fills": col("twap_id").isNotNull(),
        }
    matches_asset_class = col("asset_class") == asset_class
    return {
        subset: matches_asset_class & predicate
        for subset, predicate in predicates.items()
    }
