"""Fixed PnL and volume tiers for classifying traders."""

from collections.abc import Callable, Sequence
from operator import eq, ge, gt, lt
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when


class Tier(NamedTuple):
    """A label and its threshold condition. The last tier in a list has no condition and is the default."""

    label: str
    compare: Callable[[Column, int], Column] | None = None
    bound: int | None = None


# Published labels and their thresholds. Reports match on the exact text, spaces and dashes included.
PNL_BUCKETS = (
    Tier("Big winner   (>$1k)", gt, 1000),
    Tier("Winner       ($100–$1k)", gt, 100),
    Tier("Small winner  ($0–$100)", gt, 0),
    Tier("Breakeven", eq, 0),
    Tier("Small loser   ($0–-$100)", gt, -100),
    Tier("Loser        (-$100–-$1k)", gt, -1000),
    Tier("Big loser    (<-$1k)"),
)
VOLUME_TIERS = (
    Tier("Top 1%", ge, 99),
    Tier("Top 10%", ge, 90),
    Tier("Mid (50–90%)", ge, 50),
    Tier("Low (<50%)"),
)
PNL_COHORTS = (
    Tier("< -10k", lt, -10000),
    Tier("-10k to -1k", lt, -1000),
    Tier("-1k to 0", lt, 0),
    Tier("0 to 1k", lt, 1000),
    Tier("1k to 10k", lt, 10000),
    Tier(">= 10k"),
)


def labels(tiers: Sequence[Tier]) -> list[str]:
    """Return the tier labels in order."""
    return [tier.label for tier in tiers]


def pnl_bucket(pnl: Column) -> Column:
    """Map lifetime PnL to a winner/loser bucket."""
    return _assign_tier(pnl, PNL_BUCKETS)


def volume_tier(percentile: Column) -> Column:
    """Map a volume percentile (1 to 100) to a tier."""
    return _assign_tier(percentile, VOLUME_TIERS)


def pnl_cohort(pnl: Column) -> Column:
    """Map lifetime PnL to a dashboard PnL cohort."""
    return _assign_tier(pnl, PNL_COHORTS)


def _assign_tier(value: Column, tiers: Sequence[Tier]) -> Column:
    *conditional_tiers, default_tier = tiers
    matches = [
        when(tier.compare(value, tier.bound), tier.label) for tier in conditional_tiers
    ]
    return coalesce(*matches, lit(default_tier.label))
