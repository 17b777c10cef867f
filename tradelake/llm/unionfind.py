"""Distributed union-find over a table of parent pointers, using only joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from tradelake.llm.storage import MaterializedFrame, materialize


class UnionFind:
    """Disjoint sets of nodes, each identified by its smallest node. A node without edges is a singleton set.

    Each iteration hooks every root under its smallest adjacent root, compresses paths by pointer jumping, and keeps
    only the edges between different trees. The number of roots with edges halves at least every two iterations.
    Each step is checkpointed to ``folder``, so losing an executor recomputes at most one step.
    """

    def __init__(self, folder: str):
        self._folder = folder
        self._parents: MaterializedFrame | None = None

    def union(self, edges: DataFrame) -> None:
        """Merge the sets containing the endpoints of each edge in a two-column DataFrame."""
        cross_edges = self._between_trees(edges.toDF("high", "low"), self._parents)
        while cross_edges.count:
            min_neighbours = cross_edges.rows.groupBy(col("high").alias("node")).agg(
                F.min("low").alias("parent")
            )
            new_parents = self._flattened(materialize(min_neighbours, self._folder))
            cross_edges = self._between_trees(cross_edges.rows, new_parents)
            if self._parents is not None:
                new_parents = materialize(
                    _lookup_parent(
                        self._parents.rows, "parent", "parent", new_parents
                    ).union(new_parents.rows),
                    self._folder,
                )
            self._parents = new_parents

    def find(self, df: DataFrame, node_column: str, root_column: str) -> DataFrame:
        """Return ``df`` with ``root_column`` set to the root of each node in ``node_column``."""
        return _lookup_parent(df, node_column, root_column, self._parents)

    def _between_trees(
        self, edges: DataFrame, parents: MaterializedFrame | None
    ) -> MaterializedFrame:
        root_edges = _lookup_parent(
            _lookup_parent(edges, "high", "high", parents), "low", "low", parents
        )
        ordered_edges = root_edges.select(
            greatest("high", "low").alias("high"), least("high", "low").alias("low")
        )
        return materialize(
            ordered_edges.filter(col("high") != col("low")).distinct(), self._folder
        )

    def _flattened(self, parents: MaterializedFrame) -> MaterializedFrame:
        while True:
            grandparents = _lookup_parent(
                parents.rows, "parent", "grandparent", parents
            )
            if grandparents.filter(col("parent") != col("grandparent")).isEmpty():
                return parents
            parents = materialize(
                grandparents.select("node", col("grandparent").alias("parent")),
                self._folder,
            )


def _lookup_parent(
    df: DataFrame,
    node_column: str,
    output_column: str,
    parents: MaterializedFrame | None,
) -> DataFrame:
    if parents is None:
        return df.withColumn(output_column, col(node_column))
    joined = df.join(
        parents.join_side.toDF("_node", "_parent"),
        col(node_column) == col("_node"),
        "left",
    )
    return joined.withColumn(output_column, coalesce("_parent", node_column)).drop(
        "_node", "_parent"
    )
