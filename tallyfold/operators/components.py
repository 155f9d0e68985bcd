"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The edge count never grows and paths shrink geometrically, so even long paths converge in few iterations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.operators.joins import lookup
from tallyfold.sources.storage import materialize, scratch_tables


def connected_components(
    edges: DataFrame, store: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Map each node to the smallest node in its component, as (node, root), given undirected `edges` (node, other).

    Root nodes have no row of their own in the result.
    """
    directed_edges = edges.filter(F.col("node") != F.col("other")).select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("root"),
    )
    with scratch_tables(edges.sparkSession) as scratch_store:
        current_edges = scratch_store(directed_edges, slot="links")
        while True:
            updated_edges = scratch_store(
                _small_star(_large_star(current_edges), current_edges), slot="links"
            )
            current_edges = updated_edges.drop("moved")
            if updated_edges.filter("moved").isEmpty():
                return store(current_edges)


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the lower endpoint of each edge with that node's smallest lower neighbour, if it has one."""
    min_neighbours = _smallest_neighbours(edges).withColumnRenamed("node", "root")
    return lookup(edges, min_neighbours, "root", "left").select(
        "node",
        F.coalesce("smallest", "root").alias("root"),
        F.col("smallest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame, materialized_edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest neighbour, and reconnect its other lower neighbours to that neighbour."""
    needs_rewiring = F.col("root") != F.col("smallest")
    return (
        lookup(
            edges, _smallest_neighbours(edges), "node", key_source=materialized_edges
        )
        .select(
            F.when(needs_rewiring, F.col("root"))
            .otherwise(F.col("node"))
            .alias("node"),
            F.col("smallest").alias("root"),
            (F.col("moved") | needs_rewiring).alias("moved"),
        )
        .groupBy("node", "root")
        .agg(F.bool_or("moved").alias("moved"))
    )


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))
