"""Graph analytics on the wallet counterparty network."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, least

from tradelake.operators.graph import connected_components, pagerank
from tradelake.operators.links import frequent_pairs, build_trade_edges
from tradelake.operators.rows import lookup_join, deduplicate_fills
from tradelake.session import checkpoint


def counterparty_rank(
    fills: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Run PageRank on taker-to-maker edges; wallets that provide liquidity to active wallets rank highly."""
    return pagerank(
        build_trade_edges(fills, col("crossed")), iterations, damping
    ).withColumnsRenamed(
        {"wallet": "trader", "outgoing": "taker_links", "incoming": "maker_links"}
    )


def wash_trading_rings(
    fills: DataFrame, min_purchases: int = 3, min_percent: int = 20
) -> DataFrame:
    """Detect groups of wallets that trade back and forth among themselves.

    Two wallets are partners if each bought at least ``min_purchases`` times from the other, and these trades
    make up at least ``min_percent`` of each wallet's fills. A ring is a connected component of the partner graph.
    """
    valid_fills = fills.filter(col("side").isin("buy", "sell"))
    purchase_edges = frequent_pairs(
        build_trade_edges(valid_fills, col("side") == "buy"), min_purchases
    )
    reciprocal_pairs = (
        purchase_edges.groupBy(
            least("source", "target").alias("a"),
            greatest("source", "target").alias("b"),
        )
        .agg(count("*").alias("directions"), F.sum("links").alias("trades"))
        .filter(col("directions") == 2)
    )
    fill_counts = deduplicate_fills(fills).groupBy("address").count()
    for endpoint in ("a", "b"):
        reciprocal_pairs = lookup_join(
            reciprocal_pairs,
            fill_counts.toDF(endpoint, f"fills_{endpoint}"),
            [endpoint],
        )
    meets_min_percent = 100 * col("trades") >= min_percent * greatest(
        "fills_a", "fills_b"
    )
    partner_edges = checkpoint(
        reciprocal_pairs.filter(meets_min_percent).select("a", "b")
    )
    members = connected_components(partner_edges).toDF("trader", "ring_id")
    ring_sizes = members.groupBy("ring_id").agg(count("*").alias("ring_size"))
    partner_counts = (
        partner_edges.select(explode(array("a", "b")).alias("trader"))
        .groupBy("trader")
        .agg(count("*").alias("partners"))
    )
    return (
        lookup_join(members, ring_sizes, ["ring_id"])
        .join(partner_counts, "trader")
        .select("trader", "ring_id", "ring_size", "partners")
    )
