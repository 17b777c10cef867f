"""PageRank and connected components implemented as iterative joins, checkpointed after each iteration."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tradelake.operators.links import TradeEdges, split_multiparty_sides, degrees
from tradelake.operators.rows import lookup_join, union_by_name
from tradelake.session import delete_checkpoint, checkpoint, durable_with_totals

# Each wallet's outgoing edges are sharded so that a shard has at most roughly this many target wallets.
LINKS_PER_SHARD = 100_000
PAIRS_PER_PARTITION = 2_000_000


def pagerank(edges: TradeEdges, iterations: int, damping: float) -> DataFrame:
    """Return each wallet's ``degrees`` and PageRank ``score`` after a fixed number of iterations.

    Scores start uniform, and dangling nodes (wallets with no outgoing edges) distribute theirs to all wallets.
    Scores always sum to 1, so the dangling and teleport mass together equal the mass not propagated along edges.
    Only the contributions received along edges are stored; the remainder is a scalar shared by all wallets.
    """
    degrees_with_id = degrees(edges).withColumn("id", monotonically_increasing_id())
    wallets, (num_wallets,) = durable_with_totals(degrees_with_id, count("*"))
    if not num_wallets:
        return wallets.drop("id").withColumn("score", lit(0.0))
    shards = ceil(least("outgoing", lit(num_wallets)) / LINKS_PER_SHARD)
    edges = _prepare_edges(edges, wallets, shards)
    state = wallets.drop("wallet")
    score = lit(1 / num_wallets)
    try:
        for iteration in range(iterations):
            previous = state
            state, (propagated_mass,) = durable_with_totals(
                _propagate_scores(previous, score, edges, shards), F.sum("received")
            )
            if iteration:
                delete_checkpoint(previous)
            score = (1 - damping * propagated_mass) / num_wallets + damping * col(
                "received"
            )
    finally:
        edges.pairs.unpersist()
    return wallets.join(state.select("id", score.alias("score")), "id").drop("id")


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` in the two-column ``edge_list`` with the minimum node of its ``component``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), so long chains shrink geometrically instead of one hop at a time.
    """
    edges = edge_list.select(
        greatest(*edge_list.columns).alias("node"),
        least(*edge_list.columns).alias("lower"),
    )
    edges = checkpoint(edges.filter(col("node") != col("lower")).distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    roots = edges.select(col("lower").alias("node"), "lower").distinct()
    return edges.union(roots).withColumnRenamed("lower", "component")


def _prepare_edges(edges: TradeEdges, wallets: DataFrame, shards: Column) -> TradeEdges:
    """Map edges to numeric IDs and cache the pairs partitioned and sorted by join key to avoid reshuffling them."""
    sources = wallets.select(
        col("wallet").alias("source"), col("id").alias("from"), shards.alias("shards")
    )
    targets = wallets.select(col("wallet").alias("target"), col("id").alias("to"))
    num_partitions = max(
        wallets.sparkSession.sparkContext.defaultParallelism,
        edges.pairs.count() // PAIRS_PER_PARTITION,
    )
    pairs = (
        edges.pairs.join(sources, "source")
        .join(targets, "target")
        .select("from", pmod(xxhash64("to"), "shards"), "to", "links")
        .toDF("source", "shard", "target", "links")
        .repartition(num_partitions, "source", "shard")
        .sortWithinPartitions("source", "shard")
        .persist()
    )
    if edges.crowds is None:
        return TradeEdges(pairs, None)
    participants = edges.crowds.join(wallets, "wallet").select(
        "trade_id", "is_source", col("id").alias("wallet")
    )
    return TradeEdges(pairs, checkpoint(participants))


def _propagate_scores(
    state: DataFrame, score: Column, edges: TradeEdges, shards: Column
) -> DataFrame:
    """Split scores evenly across outgoing edges and return each wallet's degrees and total ``received``."""
    per_edge = state.filter(col("outgoing") > 0).select(
        col("id").alias("source"),
        "outgoing",
        (score / col("outgoing")).alias("received"),
    )
    per_shard = per_edge.withColumn("shard", explode(sequence(lit(0), shards - 1)))
    pair_scores = edges.pairs.join(per_shard, ["source", "shard"])
    messages = [pair_scores.withColumn("received", col("received") * col("links"))]
    if edges.crowds is not None:
        sources, targets = split_multiparty_sides(edges.crowds)
        per_trade = (
            sources.join(per_edge, "source")
            .groupBy("trade_id")
            .agg(F.sum("received").alias("received"))
        )
        messages.append(lookup_join(targets, per_trade, ["trade_id"]))
    contributions = (
        df.select(col("target").alias("id"), "received") for df in messages
    )
    return (
        union_by_name([state.withColumn("received", lit(0.0)), *contributions])
        .groupBy("id")
        .agg(
            *(F.sum(name).alias(name) for name in ("outgoing", "incoming", "received"))
        )
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("lower").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "lower")
    return lookup_join(edges, min_neighbours, ["lower"], "left").select(
        "node", coalesce("least", "lower").alias("lower")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    node = when(col("lower") == col("least"), col("node")).otherwise(col("lower"))
    edges_with_min = lookup_join(edges, _min_neighbours(edges), ["node"])
    return edges_with_min.select(
        node.alias("node"), col("least").alias("lower")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.unpivot([], ["node", "lower"], "end", "member")
    violation_flags = endpoints.groupBy("member").agg(
        (bool_or(col("end") == "node") & (count("*") > 1)).alias("tangled")
    )
    return violation_flags.filter("tangled").isEmpty()
