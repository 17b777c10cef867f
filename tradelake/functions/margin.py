"""Column expressions for the liquidation risk of snapshot positions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when


def mark_price() -> Column:
    """Return the mark price implied by the snapshot's notional and size, or null if size is 0."""
    return F.abs(try_divide("notional", "size"))


def liquidation_distance() -> Column:
    """Return the distance to the liquidation price as a fraction of the mark price; negative once breached."""
    long_distance = try_divide(mark_price() - col("liquidation_price"), mark_price())
    return when(col("size") > 0, long_distance).otherwise(-long_distance)
