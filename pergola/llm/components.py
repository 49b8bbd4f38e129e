"""Compute the connected components of an edge list using iterative joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pergola.llm.corpus import materialize
from pergola.operators.joins import lookup


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges_df`` has two node columns. In each iteration a node picks its smallest neighbour as its parent,
    shortcuts to its grandparent and reassigns its other edges to its parent, so the number of iterations is
    logarithmic in the component size (Liu and Tarjan, 2019). All edges of a large component converge on its
    root, so that join key is salted to mitigate skew. No broadcast joins are used.
    """
    src_col, dst_col = edges_df.columns
    edges_df = edges_df.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    edges_df = materialize(edges_df.filter("node <> root").distinct(), "links")
    while True:
        parents_df = materialize(
            edges_df.groupBy("node").agg(F.min("root").alias("parent")), "parents"
        )
        root_parents_df = parents_df.selectExpr(
            "node AS root", "parent AS roots_parent"
        ).hint("merge")
        rewired_df = (
            lookup(edges_df, root_parents_df, on=["root"], spread_by=["node"])
            .join(parents_df.hint("merge"), "node")
            .selectExpr(
                "IF(root = parent, node, parent) AS one",
                "coalesce(roots_parent, root) AS other",
                "root <> parent OR roots_parent IS NOT NULL AS moved",
            )
        )
        grouped_edges = rewired_df.groupBy(
            F.expr("greatest(one, other) AS node"), F.expr("least(one, other) AS root")
        )
        next_edges_df = materialize(
            grouped_edges.agg(F.max("moved").alias("moved")), "links"
        )
        edges_df = next_edges_df.filter("node <> root").drop("moved")
        if next_edges_df.filter("moved").isEmpty():
            return edges_df
