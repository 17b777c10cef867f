"""A semantic layer of named measures and dimensions that keeps metrics consistent across reports."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from tradelake.functions.utc import GRAINS, period_start, explode_periods


class TimeRange(NamedTuple):
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    @classmethod
    def ending(cls, last_day: date, days: int) -> "TimeRange":
        """Create a range of ``days`` days ending on ``last_day``, inclusive."""
        return cls(last_day - timedelta(days=days - 1), last_day)

    def previous(self) -> "TimeRange":
        """Return the immediately preceding range of the same length."""
        return TimeRange.ending(
            self.first - timedelta(days=1), (self.last - self.first).days + 1
        )


@dataclass(frozen=True)
class MetricsView:
    """Named dimensions and measures over the DataFrame ``rows``, whose date column is named by ``time``.

    ``ratios`` lists the measures that are averages or ratios and so have no meaningful share of total.
    """

    rows: DataFrame
    time: str
    smallest_grain: str
    dimensions: Mapping[str, Column]
    measures: Mapping[str, Column]
    ratios: frozenset[str] = frozenset()

    def query(
        self,
        measures: Sequence[str],
        dimensions: Sequence[str] = (),
        where: Column | str | None = None,
        time_range: TimeRange | None = None,
        grain: str | None = None,
    ) -> DataFrame:
        """Aggregate ``measures`` by ``dimensions``, and also by ``period`` if ``grain`` is given.

        ``where`` may reference both the underlying columns and the view's dimensions.
        """
        keys = _resolve_columns(self.dimensions, dimensions, "dimension")
        if grain:
            self._check_grains(grain)
            keys.insert(0, period_start(col(self.time), grain).alias("period"))
        return (
            self._selected(where, time_range)
            .groupBy(*keys)
            .agg(*self._aggregates(measures))
        )

    def breakdowns(
        self, measures: Sequence[str], dimensions: Sequence[str], grains: Sequence[str]
    ) -> DataFrame:
        """Aggregate ``measures`` at each grain, overall and by each dimension separately, in a single pass."""
        self._check_grains(*grains)
        members = {
            "all": lit(None),
            **dict(
                zip(
                    dimensions,
                    _resolve_columns(self.dimensions, dimensions, "dimension"),
                )
            ),
        }
        slices = [
            struct(lit(name).alias("dimension"), member.cast("string").alias("member"))
            for name, member in members.items()
        ]
        return (
            self.rows.select("*", explode_periods(col(self.time), grains))
            .select("*", inline(array(*slices)))
            .groupBy("grain", "period", "dimension", "member")
            .agg(*self._aggregates(measures))
        )

    def compare(self, measures: Sequence[str], time_range: TimeRange) -> DataFrame:
        """Return one row per measure with its current and previous period values and the relative change."""
        period_view = replace(
            self, dimensions={"is_current": col(self.time) >= time_range.first}
        )
        by_period = period_view.query(
            measures,
            ["is_current"],
            time_range=TimeRange(time_range.previous().first, time_range.last),
        )
        comparisons = [
            struct(
                lit(name).alias("measure"),
                F.max(when(col("is_current"), col(name)))
                .cast("double")
                .alias("current_value"),
                F.max(when(~col("is_current"), col(name)))
                .cast("double")
                .alias("previous_value"),
            )
            for name in measures
        ]
        relative_change = try_divide(
            col("current_value") - col("previous_value"), F.abs("previous_value")
        )
        return by_period.select(inline(array(*comparisons))).withColumn(
            "percent_change", relative_change
        )

    def percent_of_total(self, measures: Sequence[str], dimension: str) -> DataFrame:
        """Return each measure's ``value`` by ``dimension``, its grand ``total``, and their ratio as ``share``."""
        if ratio_measures := self.ratios.intersection(measures):
            raise ValueError(
                f"an average or ratio has no share of a total: {', '.join(sorted(ratio_measures))}"
            )
        values = melt(
            self.query(measures, [dimension]), [dimension], measures, "measure", "value"
        )
        totals = melt(self.query(measures), [], measures, "measure", "total")
        return values.join(broadcast(totals), "measure").select(
            dimension,
            "measure",
            "value",
            "total",
            try_divide("value", "total").alias("share"),
        )

    def _selected(
        self, where: Column | str | None, time_range: TimeRange | None
    ) -> DataFrame:
        df = (
            self.rows
            if time_range is None
            else self.rows.filter(col(self.time).between(*time_range))
        )
        return (
            df if where is None else df.withColumns(dict(self.dimensions)).filter(where)
        )

    def _aggregates(self, measures: Sequence[str]) -> list[Column]:
        if not measures:
            raise ValueError("name at least one measure")
        return _resolve_columns(self.measures, measures, "measure")

    def _check_grains(self, *grains: str) -> None:
        allowed = GRAINS[GRAINS.index(self.smallest_grain) :]
        for grain in grains:
            if grain not in allowed:
                raise ValueError(
                    f"this view has no grain {grain!r}; choose from {', '.join(allowed)}"
                )


def melt(
    df: DataFrame,
    keys: Sequence[Column | str],
    measures: Sequence[str],
    name_col: str,
    value_col: str,
) -> DataFrame:
    """Cast the measure columns to double and unpivot them to long format."""
    cast_df = df.withColumns(
        {measure: col(measure).cast("double") for measure in measures}
    )
    return cast_df.unpivot(list(keys), list(measures), name_col, value_col)


def _resolve_columns(
    definitions: Mapping[str, Column], names: Sequence[str], kind: str
) -> list[Column]:
    for name in names:
        if name not in definitions:
            raise ValueError(
                f"unknown {kind} {name!r}; choose from {', '.join(definitions)}"
            )
    return [definitions[name].alias(name) for name in names]
