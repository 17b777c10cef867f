"""Column expressions for order book prices, which are stored as strings."""

from pyspark.sql import Column
from pyspark.sql.functions import array_join, col, get, transform, when

# A plain cast would also accept 'NaN', 'Infinity' and '1f'.
_NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def number(text: Column) -> Column:
    """Parse a string as a double, returning null if it is not numeric."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def numbers(array_column: str) -> Column:
    """Parse each array element with ``number``. As a fast path, arrays of only digits and dots are cast directly."""
    is_plain_numeric = ~array_join(array_column, "").rlike("[^0-9.]")
    return when(
        is_plain_numeric, col(array_column).try_cast("array<double>")
    ).otherwise(transform(array_column, number))


def best_quote(side: str) -> Column:
    """Return the top-of-book price string for 'bids' or 'asks', or null if that side is empty."""
    return get(col(f"{side}.px"), 0)


def best_price(side: str) -> Column:
    """Return the top-of-book price for 'bids' or 'asks' as a double."""
    return number(best_quote(side))


def spread() -> Column:
    """Return best ask minus best bid, which is negative for a crossed book."""
    return best_price("asks") - best_price("bids")


def mid_price() -> Column:
    """Return the midpoint of the best bid and best ask."""
    return (best_price("bids") + best_price("asks")) / 2
