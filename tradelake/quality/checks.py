"""Generic data quality checks for any table and column.

Each check looks up its tables by name in a mapping of DataFrames. ``offenders`` returns the
violations, so an empty result means the check passed.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tradelake.operators.rows import lookup_join, union_by_name

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True, eq=False)
class ValueCheck:
    """Row-level check that fails for each row where the ``broken`` predicate is true."""

    table: str
    columns: Sequence[str]
    kind: str
    broken: Column

    def offenders(self, tables: Tables) -> DataFrame:
        """Return the rows that fail the check."""
        return tables[self.table].filter(self.broken)


@dataclass(frozen=True)
class Unique:
    """Uniqueness check on a key. Nulls count as a value unless ``skip_nulls`` is set."""

    table: str
    columns: Sequence[str]
    skip_nulls: bool = False
    kind: ClassVar[str] = "unique"

    def offenders(self, tables: Tables) -> DataFrame:
        """Return the duplicate keys with their ``row_count``."""
        return _failed_keys(self.verdicts(tables))

    def verdicts(self, tables: Tables) -> DataFrame:
        """Return ``row_count`` and ``failures`` per key. Each duplicate key counts as one failure."""
        is_duplicate = col("row_count") > 1
        if self.skip_nulls:
            for column in self.columns:
                is_duplicate &= col(column).isNotNull()
        return _key_counts(tables[self.table], self.columns).withColumn(
            "failures", is_duplicate.cast("long")
        )


@dataclass(frozen=True)
class Relationship:
    """Referential integrity check against a parent table. Foreign keys containing a null are ignored."""

    table: str
    columns: Sequence[str]
    parent: str
    parent_columns: Sequence[str]
    kind: ClassVar[str] = "relationship"

    def offenders(self, tables: Tables) -> DataFrame:
        """Return the orphaned keys with their ``row_count``."""
        return _failed_keys(self.verdicts(tables))

    def verdicts(self, tables: Tables) -> DataFrame:
        """Return ``row_count`` and ``failures`` per key. Each row with an orphaned key counts as one failure.

        Both sides are reduced to distinct keys first, so a hot key cannot skew the join.
        """
        parent_keys = (
            tables[self.parent]
            .select(*self.parent_columns)
            .toDF(*self.columns)
            .distinct()
        )
        is_orphaned = col("known").isNull()
        for column in self.columns:
            is_orphaned &= col(column).isNotNull()
        return (
            _key_counts(tables[self.table], self.columns)
            .join(
                parent_keys.withColumn("known", lit(True)), list(self.columns), "left"
            )
            .select(
                *self.columns,
                "row_count",
                when(is_orphaned, col("row_count")).otherwise(0).alias("failures")
            )
        )


Check = ValueCheck | Unique | Relationship


def not_null(table: str, column: str) -> ValueCheck:
    """Build a check that the column contains no nulls."""
    return ValueCheck(table, [column], "not_null", col(column).isNull())


def in_range(
    table: str, column: str, lower_bound: float, upper_bound: float
) -> ValueCheck:
    """Build a check that the column is within the inclusive bounds. Nulls pass."""
    return ValueCheck(
        table, [column], "range", ~col(column).between(lower_bound, upper_bound)
    )


def greater_than(table: str, column: str, lower_bound: float) -> ValueCheck:
    """Build a check that the column is strictly greater than ``lower_bound``. Nulls pass."""
    return ValueCheck(table, [column], "range", col(column) <= lower_bound)


def accepted_values(table: str, column: str, values: Iterable[str]) -> ValueCheck:
    """Build a check that the column exactly matches one of ``values``. Nulls pass."""
    return ValueCheck(
        table, [column], "accepted_values", ~col(column).isin(list(values))
    )


def failing_rows(tables: Tables, check: Check) -> DataFrame:
    """Return the full rows that fail a check, even when its ``offenders`` returns only keys."""
    if isinstance(check, ValueCheck):
        return check.offenders(tables)
    return lookup_join(
        tables[check.table], check.offenders(tables), check.columns, "left_semi"
    )


def run_checks(
    tables: Tables, checks: Sequence[Check], dated_by: str | None = None
) -> DataFrame:
    """Return one row per check with ``rows_checked`` and ``failures``. A failed check does not stop the others.

    All value checks on a table share one scan. If ``dated_by`` names a date column, they also report
    the ``first_date`` and ``last_date`` of their failing rows.
    """
    value_checks: dict[str, list[ValueCheck]] = {}
    reports = []
    for check in checks:
        if isinstance(check, ValueCheck):
            value_checks.setdefault(check.table, []).append(check)
        else:
            counts = (
                coalesce(F.sum(name), lit(0)) for name in ("row_count", "failures")
            )
            reports.append(
                check.verdicts(tables).select(*_result_columns(check, *counts))
            )
    reports += [
        _run_value_checks(tables[name], table_checks, dated_by)
        for name, table_checks in value_checks.items()
    ]
    return union_by_name(reports)


def _run_value_checks(
    df: DataFrame, checks: Sequence[ValueCheck], dated_by: str | None
) -> DataFrame:
    def build_result_struct(check: ValueCheck) -> Column:
        fields = _result_columns(check, count("*"), count_if(check.broken))
        if dated_by:
            failure_date = when(check.broken, col(dated_by))
            fields += [
                F.min(failure_date).alias("first_date"),
                F.max(failure_date).alias("last_date"),
            ]
        return struct(*fields)

    return df.select(inline(array(*map(build_result_struct, checks))))


def _result_columns(
    check: Check, rows_checked: Column, failures: Column
) -> list[Column]:
    return [
        lit(check.table).alias("table_name"),
        lit(check.kind).alias("check_name"),
        lit(",".join(check.columns)).alias("column_names"),
        rows_checked.alias("rows_checked"),
        failures.alias("failures"),
    ]


def _key_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.groupBy(*columns).agg(count("*").alias("row_count"))


def _failed_keys(key_results: DataFrame) -> DataFrame:
    """Return the failing keys, adding a rebalance shuffle so the check runs in its own stage across all cores.

    Unioned checks would otherwise share a final stage, whose partitions Spark sizes by compressed bytes.
    IDs compress so well that all the keys of a large table would end up in a single task.
    """
    return key_results.filter(col("failures") > 0).drop("failures").hint("rebalance")
