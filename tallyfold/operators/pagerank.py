"""Weighted PageRank on an undirected graph, implemented with iterative joins and aggregations.

With degrees D and edge weights W, the scores are D y, where y solves (D - damping W) y = (1 - damping) / N. The matrix
is symmetric positive definite, so the conjugate gradient method applies. It needs about half as many iterations as
power iteration, and in the Chronopoulos and Gear (1989) variant each takes one join and one small aggregation.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.operators.joins import repeated_lookup
from tallyfold.operators.link_tiles import block_count, tiled_flows
from tallyfold.sources.storage import materialize, scratch_tables


def pagerank(
    links: DataFrame,
    cliques: DataFrame | None = None,
    damping: float = 0.85,
    tolerance: float = 1e-8,
) -> DataFrame:
    """Return (node, score) for every non-isolated node, iterating until each relative residual is within `tolerance`.

    `links` is a materialized table of (node, target, weight) containing every edge in both directions. `cliques`
    contains (clique, size, node) and adds a weight of 1 between each pair of clique members. These edges are never
    enumerated: each member receives the clique total minus its own contribution.
    """
    # `probe` is the preconditioned residual, and `image` is the system matrix multiplied by `probe`.
    degree, residual, probe, image = map(
        F.col, ("degree", "residual", "probe", "image")
    )
    endpoints_df = links.select("node", "weight")
    if cliques is not None:
        endpoints_df = endpoints_df.union(cliques.select("node", F.col("size") - 1))

    with scratch_tables(links.sparkSession) as checkpoint:
        degrees_df = checkpoint(
            endpoints_df.groupBy("node")
            .agg(F.sum("weight").alias("degree"))
            .filter(degree > 0)
        )
        node_count, total_degree = degrees_df.agg(F.count("*"), F.sum(degree)).first()
        if not node_count:
            return materialize(degrees_df.select("node", F.lit(0.0).alias("score")))

        # Initialize scores in proportion to degree: this is close to the solution, and its residual needs no join.
        initial_score = degree / total_degree
        initial_cols = {
            "score": initial_score,
            "residual": (1 - damping) * (1 / node_count - initial_score),
        }
        state_df = degrees_df.withColumns(
            {**initial_cols, "direction": F.lit(0.0), "direction_image": F.lit(0.0)}
        )
        metrics = [
            F.sum(residual * probe),
            F.sum(image * probe),
            F.max(F.abs(F.try_divide(residual, "score"))),
        ]
        prev_gamma = alpha = None
        # Even power iteration would converge within this limit.
        max_iterations = 2 + math.ceil(math.log(node_count / tolerance) / (1 - damping))

        with _neighbour_aggregator(links, cliques, degrees_df) as compute_inflows:
            for _ in range(max_iterations):
                state_df = state_df.withColumn("probe", residual / degree)
                joined_df = state_df.join(
                    compute_inflows(state_df.select("node", "probe")), "node"
                )
                joined_df = joined_df.withColumn(
                    "image", degree * probe - damping * F.col("inflow")
                )
                state_df = checkpoint(joined_df.drop("inflow"), slot="state")
                gamma, delta, error = state_df.agg(*metrics).first()
                if not math.isfinite(gamma + delta):
                    break
                if gamma:
                    beta = gamma / prev_gamma if prev_gamma else 0.0
                    alpha = gamma / (delta - (beta * gamma / alpha if beta else 0.0))
                    state_df, prev_gamma = (
                        _update_solver_state(state_df, beta, alpha),
                        gamma,
                    )
                if error <= tolerance:
                    return materialize(state_df.select("node", "score"))
    raise ArithmeticError(f"PageRank did not converge: an error of {error} is left")


@contextmanager
def _neighbour_aggregator(
    links: DataFrame, cliques: DataFrame | None, nodes: DataFrame
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function mapping (node, probe) to (node, inflow), the weighted sum of the neighbours' `probe` values."""
    with ExitStack() as stack:
        if cliques is not None:
            members_df = cliques.select("clique", "node")
            self_loops_df = members_df.groupBy("node").agg(
                F.col("node").alias("target"), (-F.count("*")).alias("weight")
            )
            links = links.unionByName(self_loops_df)
            join_cliques = stack.enter_context(
                repeated_lookup(members_df, "node", nodes)
            )
            join_members = stack.enter_context(
                repeated_lookup(
                    members_df, "clique", members_df.select("clique").distinct()
                )
            )
        propagate = stack.enter_context(_link_propagator(links, nodes))

        def compute_inflows(vector_df: DataFrame) -> DataFrame:
            flows_df = propagate(vector_df)
            if cliques is not None:
                clique_totals_df = (
                    join_cliques(vector_df)
                    .groupBy("clique")
                    .agg(F.sum("probe").alias("flow"))
                )
                flows_df = flows_df.union(
                    join_members(clique_totals_df).select("node", "flow")
                )
            return flows_df.groupBy("node").agg(F.sum("flow").alias("inflow"))

        yield compute_inflows


@contextmanager
def _link_propagator(
    links: DataFrame, nodes: DataFrame
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function mapping (node, probe) to weighted edge contributions (node, flow), to be summed per node."""
    if num_blocks := block_count(links, nodes):
        with tiled_flows(links, nodes, num_blocks) as compute_flows:
            yield compute_flows
        return
    flow = F.col("weight") * F.col("probe")
    with repeated_lookup(links, "node", nodes) as join_links:
        yield lambda vector_df: join_links(vector_df).select("target", flow).toDF(
            "node", "flow"
        )


def _update_solver_state(state_df: DataFrame, beta: float, alpha: float) -> DataFrame:
    direction = F.col("probe") + beta * F.col("direction")
    direction_image = F.col("image") + beta * F.col("direction_image")
    return state_df.withColumns(
        {
            "direction": direction,
            "direction_image": direction_image,
            "score": F.col("score") + alpha * F.col("degree") * direction,
            "residual": F.col("residual") - alpha * direction_image,
        }
    )
