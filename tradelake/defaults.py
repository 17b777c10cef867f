"""Default date range settings for jobs."""

from datetime import UTC, date, datetime

LOOKBACK_DAYS = 30


def today() -> date:
    """Return the current UTC date."""
    return datetime.now(UTC).date()
