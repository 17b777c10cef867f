"""Check skew-resistant operators against reference window, join and loop implementations."""

from collections import Counter
from itertools import pairwise, product
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lag,
    lit,
    median,
    ntile,
    row_number,
    spark_partition_id,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from tests.compare import assert_tables_equal
from tests.rows import parse_utc, make_fill, make_df, make_trade, values
from tradelake.functions.utc import MINUTE, SECOND
from tradelake.operators import graph
from tradelake.operators.links import frequent_pairs, build_trade_edges
from tradelake.operators.ranking import (
    latest_per_key,
    with_median,
    with_rank,
    with_ntile,
)
from tradelake.operators.rows import lookup_join
from tradelake.operators.sessions import with_session
from tradelake.operators.timeline import (
    asof_join,
    preceding_agg,
    with_running_aggregates,
    overall_agg,
    range_sums,
    cumulative_agg,
)

pytestmark = pytest.mark.usefixtures("many_partitions")


def make_skewed_events_df(spark, count, seed=0, **extra_columns):
    """Build events with a hot key, null keys and values, and tied timestamps on and off slice boundaries."""
    rng = Random(seed)
    columns = {
        "key": rng.choices(["hot", "warm", "cold", None], [20, 4, 1, 3], k=count),
        "timestamp": [
            parse_utc("2026-04-06") + rng.randrange(120) * 30 * SECOND
            for _ in range(count)
        ],
        "id": range(count),
        "value": rng.choices([None, 0, 1, 1, 1, 5, -7], k=count),
    }
    return spark.createDataFrame(pa.table(columns)).withColumns(extra_columns)


@pytest.mark.parametrize("count", [1, 3, 100, 250, 1001])
def test_with_ntile_matches_builtin_ntile(spark, count):
    df = make_skewed_events_df(spark, count)
    expected = df.withColumn(
        "tile", ntile(100).over(Window.orderBy("value", "id")).cast("long")
    )
    assert_tables_equal(with_ntile(df, ["value", "id"], 100, "tile"), expected)


def test_with_rank_matches_row_number(spark):
    df = make_skewed_events_df(spark, 500)
    order_by = [desc("value"), "id"]
    key_window = Window.partitionBy("key")
    expected = df.withColumns(
        {
            "rank": row_number().over(key_window.orderBy(*order_by)).cast("long"),
            "group_size": F.count("*").over(key_window),
        }
    )
    assert_tables_equal(with_rank(df, ["key"], order_by), expected)


def test_lookup_join_allows_aqe_skew_optimization(spark, settings, capsys):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(0, 30_000, numPartitions=8).withColumn(
        "key", when(col("id") % 30 == 0, col("id"))
    )
    totals_df = lookup_join(df, df.groupBy("key").count(), ["key"]).agg(
        F.sum("count"), F.sum("id")
    )
    assert totals_df.collect()[0][0] == 29_000**2 + 1_000
    totals_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_histogram_median_matches_builtin_median(spark):
    df = make_skewed_events_df(spark, 300).dropna(subset="value")
    medians = with_median(
        df.groupBy("timestamp", "value").count(),
        ["timestamp"],
        "value",
        "count",
        "median",
    )
    expected = df.groupBy("timestamp").agg(median("value").alias("median"))
    assert_tables_equal(medians.select("timestamp", "median").distinct(), expected)


def test_latest_per_key_handles_null_ordering_values(spark):
    df = spark.createDataFrame(
        pa.table({"key": ["a", "a", "b"], "version": [None, 1, None]})
    )
    assert values(latest_per_key(df, ["key"], col("version")), "key", "version") == [
        ("a", 1),
        ("b", None),
    ]


@pytest.mark.parametrize("width", [SECOND, 5 * MINUTE, 1000 * MINUTE])
def test_running_aggregates_match_unbounded_windows(spark, width):
    df = make_skewed_events_df(spark, 400)
    value = col("value")
    running_window = Window.partitionBy("key").orderBy("timestamp", "id")
    actual = with_running_aggregates(
        df,
        ["key"],
        ["timestamp", "id"],
        width,
        total=cumulative_agg(F.sum, value),
        previous=preceding_agg(F.max, struct("timestamp", "id")),
        everything=overall_agg(F.sum, value),
    )
    expected = {
        "total": F.sum(value).over(running_window),
        "previous": lag("id").over(running_window),
        "everything": F.sum(value).over(Window.partitionBy("key")),
    }
    assert_tables_equal(
        actual.withColumn("previous", col("previous.id")), df.withColumns(expected)
    )


def test_running_aggregates_sort_by_key_and_order_columns(spark):
    df = make_skewed_events_df(spark, 400)
    numbered_df = with_running_aggregates(
        df, ["key"], ["timestamp", "id"], sort=True, n=cumulative_agg(F.sum, lit(1))
    )
    assert_tables_equal(
        numbered_df.drop("n"), df.orderBy("key", "timestamp", "id"), ordered=True
    )


def test_hot_key_is_distributed_across_partitions(spark):
    numbered_df = with_running_aggregates(
        make_skewed_events_df(spark, 2000),
        ["key"],
        ["timestamp", "id"],
        MINUTE,
        n=cumulative_agg(F.sum, lit(1)),
    )
    partition_sizes = Counter(
        partition_id
        for partition_id, _ in values(
            numbered_df.withColumn("task", spark_partition_id()), "task", "n"
        )
    )
    assert max(partition_sizes.values()) < 2000 / 3


@pytest.mark.parametrize("max_age", [0 * SECOND, MINUTE, 7 * MINUTE, 100 * MINUTE])
def test_asof_join_matches_latest_row_within_max_age(spark, max_age):
    events_df = make_skewed_events_df(spark, 300).drop("value")
    history_df = make_skewed_events_df(spark, 60, seed=1)
    history_rows = values(history_df, "timestamp", "id", "key")

    def find_latest_id(key, timestamp):
        candidates = [(t, n) for t, n, k in history_rows if k == key and t <= timestamp]
        return next(
            (n for t, n in reversed(candidates) if timestamp - t <= max_age), None
        )

    joined_df = asof_join(
        events_df, history_df, ["key"], "timestamp", max_age
    ).withColumn("match", col("latest.id"))
    assert values(joined_df, "id", "match") == [
        (n, find_latest_id(k, t))
        for n, k, t in values(events_df, "id", "key", "timestamp")
    ]


def test_range_sums_use_inclusive_bounds(spark):
    end_time = timestamp_seconds(unix_seconds("timestamp") + col("id") * 30)
    ranges_df = make_skewed_events_df(spark, 50, end=end_time).select(
        "id", "key", col("timestamp").alias("start"), "end"
    )
    history_df = make_skewed_events_df(spark, 300, seed=1).drop("id")
    history_rows = values(history_df, "key", "timestamp", "value")
    expected = [
        (n, sum(v or 0 for k, t, v in history_rows if k == key and start <= t <= end))
        for n, key, start, end in values(ranges_df, *ranges_df.columns)
    ]
    assert (
        values(
            range_sums(ranges_df, history_df, ["key"], "start", "end"), "id", "value"
        )
        == expected
    )


def test_session_gap_is_measured_from_max_preceding_end_time(spark):
    minutes = [(0, 50), (5, 6), (60, 60), (71, 72)]
    starts, ends = (
        [parse_utc("2026-04-06") + minute * MINUTE for minute in offsets]
        for offsets in zip(*minutes)
    )
    intervals_df = spark.createDataFrame(
        pa.table({"key": ["a"] * 4, "started_at": starts, "ended_at": ends})
    )
    assert values(with_session(intervals_df, ["key"], 10 * MINUTE), "session") == [
        1,
        1,
        1,
        2,
    ]


@pytest.fixture
def crowded_fills():
    """Return fills for trades with one to eight participants drawn from a small set of wallets."""
    rng = Random(3)
    return [
        make_fill(trade_id, wallet, crossed=rng.random() < 0.5 and wallet != "a")
        for trade_id in range(60)
        for wallet in rng.sample("abcdefghij", rng.choice([1, 2, 2, 2, 3, 8]))
    ]


def count_edges_brute_force(fills):
    return Counter(
        (taker["address"], maker["address"])
        for taker, maker in product(fills, fills)
        if taker["trade_id"] == maker["trade_id"]
        and taker["crossed"]
        and not maker["crossed"]
    )


@pytest.mark.parametrize("at_least", [1, 3])
def test_frequent_pairs_counts_multi_party_trades_exactly(
    spark, crowded_fills, at_least
):
    pairs = frequent_pairs(
        build_trade_edges(make_df(spark, "fills", crowded_fills), col("crossed")),
        at_least,
    )
    expected = sorted(
        (*pair, count)
        for pair, count in count_edges_brute_force(crowded_fills).items()
        if count >= at_least
    )
    assert values(pairs, "source", "target", "links") == expected


def test_pagerank_matches_reference_power_iteration(spark, crowded_fills, monkeypatch):
    monkeypatch.setattr(graph, "LINKS_PER_SHARD", 4)
    edge_counts = count_edges_brute_force(crowded_fills)
    wallets = sorted({wallet for pair in edge_counts for wallet in pair})
    out_degree = Counter(source for source, _ in edge_counts.elements())
    scores = dict.fromkeys(wallets, 1 / len(wallets))

    def transition_probability(source, target):
        return (
            edge_counts[source, target] / out_degree[source]
            if out_degree[source]
            else 1 / len(wallets)
        )

    for _ in range(3):
        scores = {
            t: 0.15 / len(wallets)
            + 0.85 * sum(scores[s] * transition_probability(s, t) for s in wallets)
            for t in wallets
        }
    ranked_df = graph.pagerank(
        build_trade_edges(make_df(spark, "fills", crowded_fills), col("crossed")),
        3,
        0.85,
    )
    assert dict(values(ranked_df, "wallet", "score")) == pytest.approx(scores)


def test_pagerank_iteration_does_not_shuffle_edges(spark, monkeypatch, capsys):
    original_checkpoint = graph.durable_with_totals

    def explain_and_checkpoint(df, *totals):
        df.explain()
        return original_checkpoint(df, *totals)

    edges = build_trade_edges(
        make_df(spark, "fills", make_trade(1, "a", "b") + make_trade(2, "b", "c")),
        col("crossed"),
    )
    monkeypatch.setattr(graph, "durable_with_totals", explain_and_checkpoint)
    graph.pagerank(edges, 2, 0.85)
    last_plan = capsys.readouterr().out.split("== Physical Plan ==")[-1]
    assert (
        "Exchange"
        not in last_plan[
            last_plan.index("SortMergeJoin") : last_plan.index("InMemoryTableScan")
        ]
    )


def test_connected_components_of_long_chain_cycle_and_pair(spark):
    chain = Random(1).sample(range(200), 200)
    edges = [
        *pairwise(chain),
        (301, 302),
        (302, 300),
        (300, 301),
        (401, 400),
        (400, 401),
    ]
    components_df = graph.connected_components(
        spark.createDataFrame(pa.table(dict(zip("ab", zip(*edges)))))
    )
    expected = (
        dict.fromkeys(chain, 0)
        | dict.fromkeys([300, 301, 302], 300)
        | dict.fromkeys([400, 401], 400)
    )
    assert values(components_df, "node", "component") == sorted(expected.items())
