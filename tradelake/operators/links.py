"""Counterparty graph edges, built without materialising every wallet pair in a multiparty trade."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit, when, zeroifnull

from tradelake.operators.ranking import top_n_per_group
from tradelake.operators.rows import union_by_name, deduplicate_fills
from tradelake.session import checkpoint


class TradeEdges(NamedTuple):
    """Directed edges from every source wallet to every target wallet of each trade.

    ``pairs`` holds the edge count (``links``) per ``source`` and ``target`` for two-party trades.
    Multiparty trades would expand into too many pairs, so ``crowds`` lists their participants instead:
    ``trade_id``, ``wallet``, ``is_source``, and the trade's ``sources`` and ``targets`` counts. It is None
    for well-formed data, which has no multiparty trades.
    """

    pairs: DataFrame
    crowds: DataFrame | None


def build_trade_edges(fills: DataFrame, is_source: Column) -> TradeEdges:
    """Build edges from wallets whose fill satisfies ``is_source`` to their counterparties in the same trade."""
    participants = deduplicate_fills(
        fills, is_source.alias("is_source")
    ).withColumnRenamed("address", "wallet")
    trades = participants.groupBy("trade_id").agg(
        count_if("is_source").alias("sources"),
        count_if(~col("is_source")).alias("targets"),
        F.max(when(col("is_source"), col("wallet"))).alias("source"),
        F.max(when(~col("is_source"), col("wallet"))).alias("target"),
    )
    multiparty_trade_id = when(col("sources") + col("targets") > 2, col("trade_id"))
    edge_counts = checkpoint(
        trades.dropna(subset=["source", "target"])
        .groupBy(
            "source",
            "target",
            "sources",
            "targets",
            multiparty_trade_id.alias("trade_id"),
        )
        .agg(count("*").alias("links"))
    )
    pairs = edge_counts.filter(col("trade_id").isNull()).select(
        "source", "target", "links"
    )
    multiparty_trades = edge_counts.dropna(subset="trade_id").select(
        "trade_id", "sources", "targets"
    )
    return TradeEdges(
        pairs,
        (
            None
            if multiparty_trades.isEmpty()
            else checkpoint(participants.join(multiparty_trades, "trade_id"))
        ),
    )


def split_multiparty_sides(participants: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split multiparty trade participants into ``(trade_id, source)`` and ``(trade_id, target)`` DataFrames."""
    return (
        participants.filter(col("is_source")).select(
            "trade_id", col("wallet").alias("source")
        ),
        participants.filter(~col("is_source")).select(
            "trade_id", col("wallet").alias("target")
        ),
    )


def degrees(edges: TradeEdges) -> DataFrame:
    """Return the out-degree (``outgoing``) and in-degree (``incoming``) of each ``wallet`` in the graph."""
    endpoints = [
        edges.pairs.select(
            col("source").alias("wallet"), col("links").alias("outgoing")
        ),
        edges.pairs.select(
            col("target").alias("wallet"), col("links").alias("incoming")
        ),
    ]
    if edges.crowds is not None:
        outgoing = when(col("is_source"), col("targets"))
        incoming = when(~col("is_source"), col("sources"))
        endpoints.append(
            edges.crowds.select(
                "wallet", outgoing.alias("outgoing"), incoming.alias("incoming")
            )
        )
    return (
        union_by_name(endpoints)
        .groupBy("wallet")
        .agg(*(zeroifnull(F.sum(c)).alias(c) for c in ("outgoing", "incoming")))
    )


def frequent_pairs(edges: TradeEdges, min_count: int) -> DataFrame:
    """Return ``(source, target)`` pairs with at least ``min_count`` edges, with the exact count in ``links``.

    Each wallet's ``min_count - 1`` largest multiparty trades by participant count are deferred rather than
    expanded into pairs. A frequent pair must share at least one other trade, so it still becomes a candidate,
    and the deferred trades are then counted for candidate pairs only.
    """
    pairs = edges.pairs
    if edges.crowds is not None:
        participant_count_desc = [desc(col("sources") + col("targets")), "trade_id"]
        deferred = top_n_per_group(
            edges.crowds, ["wallet", "is_source"], participant_count_desc, min_count - 1
        )
        deferred_sources, deferred_targets = split_multiparty_sides(deferred)
        sources, targets = split_multiparty_sides(
            edges.crowds.join(deferred, ["trade_id", "wallet"], "left_anti")
        )
        pairs = checkpoint(_sum_edge_counts(pairs, sources.join(targets, "trade_id")))
        pairs = _sum_edge_counts(
            pairs,
            pairs.join(deferred_sources, "source").join(
                targets.union(deferred_targets), ["trade_id", "target"]
            ),
            pairs.join(deferred_targets, "target").join(
                sources, ["trade_id", "source"]
            ),
        )
    return pairs.filter(col("links") >= min_count)


def _sum_edge_counts(pairs: DataFrame, *edge_dfs: DataFrame) -> DataFrame:
    unit_edges = (
        df.select("source", "target", lit(1).alias("links")) for df in edge_dfs
    )
    return (
        union_by_name([pairs, *unit_edges])
        .groupBy("source", "target")
        .agg(F.sum("links").alias("links"))
    )
