"""Catalog of raw datasets, their locations in the lake, and venue and date filters for reading them."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql.types import StructType

from tradelake.functions.names import NATIVE_DEX
from tradelake.sources import schemas


@dataclass(frozen=True)
class Dataset:
    """A raw dataset, stored in a global directory for all venues, in per-venue directories, or both."""

    schema: StructType
    global_folder: str | None = None
    dex_folder: str | None = None
    subsets: tuple[str, ...] = ("all",)
    # Set only for fills datasets restricted to a single asset class.
    asset_class: str | None = None


# Lake directory layout. Each directory has one 'date=YYYY-MM-DD' partition per day with data.
DATASETS = {
    "fills": Dataset(schemas.FILLS_SCHEMA, "global/fills/raw"),
    "spot_fills": Dataset(
        schemas.FILLS_SCHEMA,
        "global/fills/spot/{subset}",
        subsets=("all", "builder_fills"),
        asset_class="spot",
    ),
    "perp_fills": Dataset(
        schemas.FILLS_SCHEMA,
        dex_folder="by_dex/{dex}/fills/perp/{subset}",
        subsets=("all", "liquidations", "adl", "builder_fills", "twap_fills"),
        asset_class="perp",
    ),
    "fill_revisions": Dataset(schemas.FILL_REVISIONS_SCHEMA, "global/fills/revisions"),
    "candles": Dataset(
        schemas.CANDLES_SCHEMA, "global/candles/1s", "by_dex/{dex}/candles/1s"
    ),
    "perp_snapshots": Dataset(
        schemas.PERP_SNAPSHOTS_SCHEMA,
        "global/snapshots/perp/all",
        "by_dex/{dex}/snapshots/perp",
    ),
    "spot_snapshots": Dataset(schemas.SPOT_SNAPSHOTS_SCHEMA, "global/snapshots/spot"),
    "account_values": Dataset(
        schemas.ACCOUNT_VALUES_SCHEMA, "global/snapshots/account_values"
    ),
    "order_books": Dataset(
        schemas.ORDER_BOOKS_SCHEMA, dex_folder="by_dex/{dex}/orderbook/1m/perps"
    ),
}

FILL_DATASETS = ("fills", "spot_fills", "perp_fills")
SNAPSHOT_DATASETS = ("perp_snapshots", "spot_snapshots", "account_values")
DAILY_DATASETS = ("fills", "candles", *SNAPSHOT_DATASETS)
# Non-overlapping datasets that together cover everything the exchange records.
PRIMARY_DATASETS = (*DAILY_DATASETS, "order_books")


@dataclass(frozen=True)
class Source:
    """Raw data at ``root``, optionally filtered by venue and by an inclusive range of partition dates.

    ``root`` is either a lake or a directory with one ``<dataset>.parquet`` table per dataset.
    ``native_dex`` is the venue whose market names have no prefix.
    """

    root: str
    dexes: Sequence[str] | None = None
    first_day: date | None = None
    last_day: date | None = None
    native_dex: str = NATIVE_DEX

    def __post_init__(self) -> None:
        if isinstance(self.dexes, str):
            raise TypeError(f"dexes is a list of venues, such as [{self.dexes!r}]")

    @staticmethod
    def of(source: "SourceLike") -> "Source":
        """Return a ``Source`` unchanged, or wrap a path in an unfiltered ``Source``."""
        return source if isinstance(source, Source) else Source(str(source))

    def since(self, day: date) -> "Source":
        """Return a copy restricted to data delivered on or after ``day``."""
        return replace(self, first_day=max(day, self.first_day or day))

    def until(self, day: date) -> "Source":
        """Return a copy restricted to data delivered on or before ``day``."""
        return replace(self, last_day=min(day, self.last_day or day))

    def covers(self, day: date) -> bool:
        """Return whether a partition date is within the selected range."""
        return (self.first_day or day) <= day <= (self.last_day or day)


SourceLike = Source | str


def find_dataset(name: str, subset: str = "all") -> Dataset:
    """Look up a dataset, raising on an unknown name or subset so a typo is not mistaken for missing data."""
    if name not in DATASETS:
        raise ValueError(f"unknown dataset {name!r}; choose from {', '.join(DATASETS)}")
    if subset not in DATASETS[name].subsets:
        raise ValueError(
            f"{name} has no subset {subset!r}; choose from {', '.join(DATASETS[name].subsets)}"
        )
    return DATASETS[name]
