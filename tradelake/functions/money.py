"""Decimal arithmetic for monetary amounts and asset quantities.

Amounts that are summed and then compared, ranked or merged stay exact decimals, so Spark's
summation order cannot move a trader across a threshold. They are cast to double for display.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when
from pyspark.sql.types import DecimalType

# Quote tokens treated as USD equivalents.
DOLLAR_TOKENS = ("QUSA", "QUSB", "QUSC")

AMOUNT = DecimalType(20, 10)
TOTAL = DecimalType(38, 10)
PRODUCT = DecimalType(38, 20)
_NARROW_AMOUNT = DecimalType(17, 10)


def exact_product(left: Column, right: Column) -> Column:
    """Multiply two amounts, preserving all 20 decimal places.

    Spark reduces the result scale to 17 unless one operand is cast to a lower precision. Any operand
    below ten million fits that cast, so every product below 10^14 is exact. Products of 10^18 or more
    overflow to null, so a single outlier row cannot fail a load.
    """
    return coalesce(
        (left.try_cast(_NARROW_AMOUNT) * right).cast(PRODUCT),
        (left * right.try_cast(_NARROW_AMOUNT)).cast(PRODUCT),
        (left * right).try_cast(PRODUCT),
    )


def exact_sum(amount: Column | str) -> Column:
    """Return the sum as a decimal with a scale of 10."""
    return F.sum(amount).cast(TOTAL)


def sum_where(condition: Column, amount: Column) -> Column:
    """Sum ``amount`` over the rows in a group that match ``condition``, returning 0 if none match."""
    return F.sum(when(condition, amount).otherwise(0))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double for display."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_columns})
