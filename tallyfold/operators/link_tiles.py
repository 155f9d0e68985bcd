"""Block-partitioned neighbour aggregation for iterative algorithms on large undirected graphs.

Nodes are hash-partitioned into blocks, and the edges between two blocks form a tile of the adjacency matrix. Each tile
is packed into arrays once and cached. An iteration sends each tile the values of its two blocks and sums the partial
results, so the edges are never joined, hashed or shuffled again.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

_TILE_LINKS = 1_000_000
_MOST_VALUES_PER_LINK = 4
_TILES_PER_TASK = 4
_TILE = ("low", "high")


def block_count(links: DataFrame, nodes: DataFrame) -> int | None:
    """Return the block count for the target tile size, or None if the graph is too small or sparse to benefit."""
    link_count = links.count()
    if link_count <= _TILE_LINKS * links.sparkSession.sparkContext.defaultParallelism:
        return None
    blocks = math.ceil(math.sqrt(link_count / _TILE_LINKS))
    return (
        blocks if blocks * nodes.count() <= _MOST_VALUES_PER_LINK * link_count else None
    )


@contextmanager
def tiled_flows(
    links: DataFrame, nodes: DataFrame, blocks: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function mapping (node, probe) to (node, flow), the weighted sum of the neighbours' `probe` values.

    `links` must contain (node, target, weight) in both directions. `nodes` must be materialized, and the function's
    input must have one row per node. Tiles are cached and are recomputed from `links` if an executor is lost.
    """

    def get_block_id(col_name: str) -> Column:
        return F.pmod(F.xxhash64(F.col(col_name).cast(node_type)), F.lit(blocks))

    def group_by_block(df: DataFrame) -> GroupedData:
        return df.withColumn("block", get_block_id("node")).groupBy("block")

    def group_by_tile(blocks_df: DataFrame) -> GroupedData:
        replicated_df = blocks_df.withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
        )
        tile_keys = {
            "low": F.least("block", "other"),
            "high": F.greatest("block", "other"),
        }
        return replicated_df.withColumns(tile_keys).groupBy(*_TILE)

    # A node's array index is its position among the sorted node ids of its block.
    def pack_links(tile: pa.Table, block_nodes: pa.Table) -> pa.Table:
        ids = {
            key.as_py(): id_list.values.sort()
            for key, id_list in zip(block_nodes["block"], block_nodes["nodes"])
        }
        packed = []
        if (
            len(tile)
            and (low := tile["low"][0].as_py()) in ids
            and (high := tile["high"][0].as_py()) in ids
        ):
            columns = {
                "lows": pc.index_in(tile["node"], ids[low]),
                "highs": pc.index_in(tile["target"], ids[high]),
                "weights": tile["weight"],
            }
            matched = pa.table(columns).drop_null()
            packed.append(
                {"low": low, "high": high}
                | {name: matched[name].to_numpy().tobytes() for name in columns}
            )
        types = dict.fromkeys(_TILE, pa.int64()) | dict.fromkeys(
            ("lows", "highs", "weights"), pa.binary()
        )
        return pa.Table.from_pylist(packed, pa.schema(types))

    def pack_vector(rows: pa.Table) -> pa.Table:
        return pa.table(
            {
                "block": rows["block"][:1],
                "values": [rows.sort_by("node")["probe"].to_numpy().tobytes()],
            }
        )

    def multiply_tiles(tiles: pa.Table, vector_blocks: pa.Table) -> pa.Table:
        values = {
            row["block"]: np.frombuffer(row["values"])
            for row in vector_blocks.to_pylist()
        }
        sums = []
        for tile in tiles.to_pylist():
            low, high = (
                (tile[side], np.frombuffer(tile[f"{side}s"], np.int32))
                for side in _TILE
            )
            directions = (
                [(low, high)]
                if tile["low"] == tile["high"]
                else [(low, high), (high, low)]
            )
            for (src, src_indices), (dst, dst_indices) in directions:
                products = values[src][src_indices] * np.frombuffer(tile["weights"])
                sums.append(
                    {
                        "block": dst,
                        "values": np.bincount(
                            dst_indices, products, len(values[dst])
                        ).tobytes(),
                    }
                )
        return pa.Table.from_pylist(
            sums, pa.schema({"block": pa.int64(), "values": pa.binary()})
        )

    def merge_sums(block_nodes: pa.Table, partial_sums: pa.Table) -> pa.Table:
        flows = sum(
            (np.frombuffer(packed.as_py()) for packed in partial_sums["values"]),
            np.zeros(len(block_nodes)),
        )
        return pa.table({"node": block_nodes.sort_by("node")["node"], "flow": flows})

    nodes, node_type = nodes.select("node"), dict(nodes.dtypes)["node"]
    block_schema = "block bigint, values binary"
    num_partitions = max(
        links.sparkSession.sparkContext.defaultParallelism,
        math.comb(blocks + 1, 2) // _TILES_PER_TASK,
    )
    # An off-diagonal tile stores each edge in one direction and is applied in both.
    tiles_df = (
        links.withColumns(
            {
                "low": get_block_id("node"),
                "high": get_block_id("target"),
                "weight": F.col("weight").cast("double"),
            }
        )
        .filter(F.col("low") <= F.col("high"))
        .groupBy(*_TILE)
        .cogroup(
            group_by_tile(
                group_by_block(nodes).agg(F.collect_list("node").alias("nodes"))
            )
        )
        .applyInArrow(
            pack_links,
            "low bigint, high bigint, lows binary, highs binary, weights binary",
        )
        .repartition(num_partitions, *_TILE)
        .sortWithinPartitions(*_TILE)
    )

    def compute_flows(vector_df: DataFrame) -> DataFrame:
        vector_by_tile = group_by_tile(
            group_by_block(vector_df).applyInArrow(pack_vector, block_schema)
        )
        sums_df = (
            tiles_df.groupBy(*_TILE)
            .cogroup(vector_by_tile)
            .applyInArrow(multiply_tiles, block_schema)
        )
        return (
            group_by_block(nodes)
            .cogroup(sums_df.groupBy("block"))
            .applyInArrow(merge_sums, f"node {node_type}, flow double")
        )

    tiles_df.persist()
    try:
        tiles_df.count()
        yield compute_flows
    finally:
        tiles_df.unpersist()
