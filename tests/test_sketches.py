"""Check that sketch estimates stay within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, lit

from tests.compare import run_sql
from tests.rows import parse_utc, values
from tradelake.analytics import queries, sketches
from tradelake.sources.sql import UNIQUE_FILLS_SQL, UNIQUE_PERP_FILLS_SQL


@pytest.fixture(params=["large_sample_tables", "awkward_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def query_exact_values(tables, statement):
    """Run the SQL statement and return a dict of its last column, keyed by a tuple of the other columns."""
    return {
        row[:-1]: row[-1]
        for row in zip(*(column.to_pylist() for column in run_sql(tables, statement)))
    }


def test_unique_traders_are_within_three_percent(spark, tables):
    exact_counts = query_exact_values(
        tables,
        f"""SELECT grain, date_trunc(grain, day)::DATE AS period, coin, count(DISTINCT address)
            FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM ({UNIQUE_PERP_FILLS_SQL}))
            GROUP BY grain, period, ROLLUP (coin)""",
    )
    estimates = values(
        queries.approx_unique_traders(spark, tables),
        "grain",
        "period",
        "coin",
        "unique_traders",
    )
    assert {row[:-1]: row[-1] for row in estimates} == pytest.approx(
        exact_counts, rel=0.03
    )


def test_sketch_stays_small_for_a_million_traders(spark):
    fills = spark.range(1_000_000).select(
        col("id").cast("string").alias("address"),
        lit("AAA").alias("coin"),
        lit(parse_utc("2026-04-06")).alias("timestamp"),
    )
    daily_sketches = sketches.daily_trader_sketches(fills)
    assert len(values(daily_sketches, "sketch")[0]) < 17_000
    assert values(
        sketches.unique_traders(daily_sketches, ["year"]), "unique_traders"
    ) == pytest.approx([1e6, 1e6], rel=0.03)


def test_trade_size_quantile_rank_error_is_within_half_a_percent(spark, tables):
    sizes = query_exact_values(
        tables,
        f"""SELECT coin, list(value::DOUBLE ORDER BY value) FROM ({UNIQUE_FILLS_SQL})
            WHERE crossed GROUP BY ROLLUP (coin)""",
    )
    estimates = values(
        queries.approx_trade_size_quantiles(spark, tables),
        "coin",
        "percentile",
        "trades",
        "value_usd",
    )
    assert len(estimates) == 5 * len(sizes)
    for coin, percentile, trade_count, value in estimates:
        sorted_sizes = sizes[coin,]
        assert trade_count == len(sorted_sizes)
        assert (
            100 * bisect_left(sorted_sizes, value * (1 - 1e-12)) / trade_count
            <= percentile + 0.5
        )
        assert (
            100 * bisect_right(sorted_sizes, value * (1 + 1e-12)) / trade_count
            >= percentile - 0.5
        )


def test_volume_percentiles_are_monotonic_and_within_one_percentile(spark, tables):
    exact_volumes = query_exact_values(
        tables,
        f"SELECT address, sum(value)::DOUBLE FROM ({UNIQUE_PERP_FILLS_SQL}) GROUP BY 1",
    )
    estimates = queries.approx_volume_percentile(spark, tables)
    ranked_traders = values(
        estimates, "lifetime_volume_usd", "volume_percentile", "trader"
    )
    assert {(trader,): volume for volume, _, trader in ranked_traders} == pytest.approx(
        exact_volumes
    )
    sorted_volumes, percentiles, _ = zip(*ranked_traders)
    assert (
        list(percentiles) == sorted(percentiles)
        and 1 <= percentiles[0] <= percentiles[-1] <= 100
    )
    for volume, percentile in zip(sorted_volumes, percentiles):
        lower_pct, upper_pct = (
            100 * search(sorted_volumes, volume) / len(sorted_volumes)
            for search in (bisect_left, bisect_right)
        )
        assert math.floor(lower_pct) <= percentile <= math.ceil(upper_pct + 1)
