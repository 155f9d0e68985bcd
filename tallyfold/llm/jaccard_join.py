"""Jaccard similarity self-join of documents on word shingles, using a MinHash LSH forest (Bawa et al., 2005).

1. Collapse exact duplicates into one text with a count. Each text has a path in every tree.
2. Sort the paths so that the leaves under any node of a tree's prefix trie are adjacent. A single scan selects the
   candidate leaves that share a long enough prefix, and only their texts are read a second time.
3. Start the search at full-length paths. Estimate the number of missing links (similar pairs) from the similarities of
   those found so far, and shorten the prefix until that estimate meets the target recall.
4. Verify texts that share a node exactly. They are partitioned into bounded blocks that co-locate near-duplicates, and
   only blocks that share a node are compared. Pairs are never materialized, and a group of any size is split over tasks.
5. In a group too large for one block, the triangle inequality guarantees that texts close enough to its centre are all
   linked. Their links are counted without pairwise comparison, so a dense group takes only linear time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.parsing import evaluate_once
from tallyfold.llm.key_bitmap import split_by_key_bitmap
from tallyfold.llm.minhash import (
    FULL_DEPTH,
    TILE_RESULT_SCHEMA,
    suffix_bits,
    compare_tile,
    jaccard,
    shingle_set,
    signature,
)
from tallyfold.operators.components import connected_components
from tallyfold.operators.joins import lookup
from tallyfold.operators.ranking import top_n_per_group
from tallyfold.sources.storage import ScratchStore, materialize, scratch_tables

_SHINGLES_PER_BLOCK = 2**20
_MOST_BROADCAST_KEYS = 10**6


class LSHForestConfig(NamedTuple):
    """Settings for shingle width, similarity threshold, target recall, number of trees and block size."""

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    trees: int = 32
    texts_per_block: int = 1024

    def chance(self, similarity: float, depth: int) -> float:
        """Return the probability that two texts share a prefix of length `depth` in at least one tree."""
        return 1 - (1 - similarity**depth) ** self.trees

    def depth_for(self, links: Mapping[float, float]) -> int:
        """Return the greatest depth expected to meet the target recall. `links` maps similarity to link count."""
        for depth in range(FULL_DEPTH, 0, -1):
            expected = sum(
                n * self.chance(similarity, depth) for similarity, n in links.items()
            )
            if expected >= self.recall * sum(links.values()):
                return depth
        raise ValueError(
            f"{self.trees} trees cannot reach a recall of {self.recall} at similarity {self.threshold}"
        )


def jaccard_join(
    docs: DataFrame, forest: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Cluster near-duplicates, returning (doc_id, class_id, n_links, class_size) for each (doc_id, text) row.

    Two rows are linked if the Jaccard similarity of their shingle sets is at least the threshold. Words are split on
    whitespace and compared case-insensitively. `n_links` counts a row's linked rows, including exact duplicates. A class
    (cluster) is a connected component of rows, identified by its smallest doc_id.

    A text shorter than a shingle is a single shingle, so null, empty and blank texts form one cluster. Duplicate rows
    each count, as do rows with a null or duplicate id. Other columns are ignored, and empty input gives empty output.
    """
    with scratch_tables(docs.sparkSession) as keep:
        return materialize(
            _cluster_documents(docs, forest, keep).select(
                "doc_id", "class_id", "n_links", "class_size"
            )
        )


def drop_near_duplicates(
    docs: DataFrame, forest: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Return exactly one row per `jaccard_join` cluster, the one with the smallest doc_id, with all its columns."""

    def build_row_key(digest: Column) -> Column:
        return F.concat(
            digest, F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")
        ).alias("key")

    # A cluster's representative is removed only if other rows share its id and digest; one of them is then restored.
    with scratch_tables(docs.sparkSession) as keep:
        duplicates = _cluster_documents(docs, forest, keep).filter(
            F.col("class_size") > 1
        )
        key_counts = duplicates.groupBy(build_row_key(F.col("digest")), "stays").count()
        keys_to_remove = materialize(
            key_counts.filter(~F.col("stays") | (F.col("count") > 1))
        )
    keyed_docs = docs.select(build_row_key(_text_digest()), F.struct("*").alias("row"))
    representative_copies = _filter_by_keys(
        keyed_docs, keys_to_remove.filter("stays").select("key"), "left_semi"
    )
    restored = top_n_per_group(
        representative_copies, "key", [F.col("row").cast("string")]
    )
    return (
        _filter_by_keys(keyed_docs, keys_to_remove.select("key"), "left_anti")
        .union(restored)
        .select("row.*")
    )


def _text_digest() -> Column:
    return F.unhex(F.left(F.sha2(F.coalesce("text", F.lit("")), 256), F.lit(32)))


def _filter_by_keys(texts: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join `texts` to materialized `keys`, broadcasting a small key set to avoid a shuffle.

    For a larger key set, prefilter with a bitmap of the keys so that only possible matches are shuffled.
    """
    if keys.count() <= _MOST_BROADCAST_KEYS:
        return texts.join(F.broadcast(keys), keys.columns, how)
    candidates, unmatched = split_by_key_bitmap(texts, keys)
    joined = lookup(candidates, keys, keys.columns, how)
    return joined.unionByName(unmatched) if how == "left_anti" else joined


def _cluster_documents(
    docs: DataFrame, forest: LSHForestConfig, keep: ScratchStore
) -> DataFrame:
    """Return the join result with each row's `digest` and a `stays` flag marking its cluster's representative."""
    signature_col = evaluate_once(signature("text", forest.shingle_words, forest.trees))
    hashed_docs = keep(
        docs.select(
            "doc_id", _text_digest().alias("digest"), signature_col.alias("signature")
        )
    )
    texts = keep(
        hashed_docs.groupBy("digest")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.count("*").alias("copies"),
            F.first("signature").alias("any"),
        )
        .select(
            F.monotonically_increasing_id().alias("text_id"),
            "digest",
            "first_id",
            "copies",
            "any.*",
        )
    )
    clusters = keep(
        _build_duplicate_clusters(
            texts, _search_forest(docs, texts, forest, keep), keep
        )
    )
    is_leader = (F.col("digest") == F.col("leader.digest")) & F.col(
        "doc_id"
    ).eqNullSafe(F.col("leader.first_id"))
    return lookup(hashed_docs.drop("signature"), clusters, "digest", "left").select(
        "doc_id",
        "digest",
        F.coalesce("leader.first_id", "doc_id").alias("class_id"),
        F.zeroifnull("n_links").alias("n_links"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        (F.col("leader").isNull() | is_leader).alias("stays"),
    )


def _search_forest(
    docs: DataFrame, texts: DataFrame, forest: LSHForestConfig, keep: ScratchStore
) -> DataFrame:
    """Search progressively shorter prefixes until the target recall is met, and return the union of all tile results."""
    min_depth = forest.depth_for({forest.threshold: 1})
    leaves = keep(_find_candidate_leaves(texts, min_depth))
    shingle_sets = keep(
        _build_shingle_sets(
            docs, keep(texts.join(leaves, "text_id", "left_semi")), forest
        )
    )
    threshold = forest.threshold
    link_counts = Counter()

    depths = range(FULL_DEPTH, FULL_DEPTH + 1)
    members, homes = _build_neighbourhoods(leaves, depths, keep)
    cores = _find_dense_cores(homes, shingle_sets, forest, keep)
    results = [] if cores is None else [_infer_core_links(cores)]
    while True:
        tiles = (
            _visits(members, homes, cores, forest, keep)
            .join(shingle_sets, "text_id")
            .groupBy("low_block", "high_block")
        )
        results.append(
            keep(
                tiles.applyInArrow(
                    lambda tile: compare_tile(tile, depths, threshold),
                    TILE_RESULT_SCHEMA,
                )
            )
        )
        for percent, n_links in (
            results[-1]
            .select(F.explode("by_percent"))
            .groupBy("key")
            .sum("value")
            .collect()
        ):
            link_counts[max(percent / 100, threshold)] += n_links

        # Weight each link by 1 / p, where p is its detection probability. With no links yet, assume the worst case.
        estimated = {
            similarity: n / forest.chance(similarity, depths.start)
            for similarity, n in link_counts.items()
        }
        depths = range(forest.depth_for(estimated or {threshold: 1}), depths.start)
        if not depths:
            return reduce(DataFrame.union, results)
        members, homes = _build_neighbourhoods(leaves, depths, keep)


def _find_candidate_leaves(texts: DataFrame, depth: int) -> DataFrame:
    """Return the leaves (tree, path, text_id, size) sharing a prefix of length `depth` with a neighbour in sort order.

    Prefixes rarely collide across trees, so all trees are sorted together. Range partitioning may split a large node,
    so the first and last leaves of each batch are always kept.
    """
    shift = suffix_bits(depth)

    def filter_shared_prefixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefixes = batch["path"].to_numpy() >> shift
            same_prefix = np.concatenate(
                [[True], prefixes[1:] == prefixes[:-1], [True]]
            )
            yield batch.filter(same_prefix[1:] | same_prefix[:-1])

    leaves = texts.select(
        F.posexplode("paths").alias("tree", "path"), "text_id", "size"
    )
    sorted_leaves = leaves.repartitionByRange(
        "path", "tree", "text_id"
    ).sortWithinPartitions("path")
    return sorted_leaves.mapInArrow(filter_shared_prefixes, leaves.schema)


def _build_shingle_sets(
    docs: DataFrame, texts: DataFrame, forest: LSHForestConfig
) -> DataFrame:
    candidates = _filter_by_keys(
        docs.select(_text_digest().alias("digest"), "text"),
        texts.select("digest"),
        "left_semi",
    )
    return (
        candidates.dropDuplicates(["digest"])
        .join(texts, "digest")
        .select(
            "text_id",
            "copies",
            "paths",
            shingle_set("text", forest.shingle_words).alias("shingles"),
        )
    )


def _build_neighbourhoods(
    leaves: DataFrame, depths: range, keep: ScratchStore
) -> tuple[DataFrame, DataFrame]:
    """Return the members (node, text_id) of nodes where texts first collide at `depths`, and their neighbourhoods.

    A text's neighbourhood id (`home`) is found by two hops, each to the smallest text_id sharing a node, which mostly
    co-locates near-duplicates. Any assignment would give the same links; this one limits replication across tiles.
    """
    node_leaves = leaves.withColumn(
        "node", F.xxhash64("tree", F.shiftright("path", suffix_bits(depths.start)))
    )
    branch = (
        F.shiftright("path", suffix_bits(depths.stop))
        if depths.stop <= FULL_DEPTH
        else F.col("text_id")
    )
    branching_nodes = (
        node_leaves.groupBy("node")
        .agg(
            F.min("text_id").alias("via"),
            F.count("*").alias("crowd"),
            (F.min(branch) != F.max(branch)).alias("new"),
        )
        .filter("new")
    )
    members = keep(
        lookup(node_leaves, branching_nodes, "node").select(
            "node", "text_id", "size", "via", "crowd"
        ),
        slot="members",
    )
    min_neighbours = keep(
        members.groupBy("text_id", "size").agg(
            F.min("via").alias("via"), F.sum("crowd").alias("company")
        )
    )
    homes = lookup(
        min_neighbours,
        min_neighbours.select("text_id", "via").toDF("via", "home"),
        "via",
    )
    return members.select("node", "text_id"), keep(homes, slot="homes")


def _find_oversized_neighbourhoods(
    homes: DataFrame, forest: LSHForestConfig
) -> DataFrame:
    """Return multi-block neighbourhoods with their block count (`parts`) and most frequently colliding text (`centre`)."""
    load = F.greatest(
        F.count("*") / forest.texts_per_block, F.sum("size") / _SHINGLES_PER_BLOCK
    )
    block_counts = homes.groupBy("home").agg(
        F.ceil(load).alias("parts"), F.max_by("text_id", "company").alias("centre")
    )
    return block_counts.filter(F.col("parts") > 1)


def _find_dense_cores(
    homes: DataFrame,
    shingle_sets: DataFrame,
    forest: LSHForestConfig,
    keep: ScratchStore,
) -> DataFrame | None:
    """Return (text_id, centre, copies) for the core of each oversized neighbourhood, or None if none is oversized.

    A core consists of the texts within half the maximum allowed Jaccard distance of the centre.
    """
    oversized = keep(_find_oversized_neighbourhoods(homes, forest))
    if oversized.isEmpty():
        return None
    centres = keep(
        oversized.join(
            shingle_sets.select("text_id", "shingles").toDF("centre", "central"),
            "centre",
        )
    )
    candidates = lookup(homes, oversized, "home", "left_semi").join(
        shingle_sets, "text_id"
    )
    is_in_core = jaccard("shingles", "central") > (1 + forest.threshold) / 2
    core_texts = lookup(candidates, centres, "home", key_source=homes).filter(
        is_in_core
    )
    return keep(core_texts.select("text_id", "centre", "copies"))


def _infer_core_links(cores: DataFrame) -> DataFrame:
    """Return the link counts and roots within each core in the tile result schema, without comparing any pairs."""
    with_core_size = lookup(
        cores, cores.groupBy("centre").agg(F.sum("copies").alias("rows")), "centre"
    )
    results = with_core_size.select(
        "text_id", "centre", F.col("rows") - F.col("copies"), F.lit(None)
    )
    return results.toDF("text_id", "root", "links", "by_percent")


def _visits(
    members: DataFrame,
    homes: DataFrame,
    cores: DataFrame | None,
    forest: LSHForestConfig,
    keep: ScratchStore,
) -> DataFrame:
    """Pair each text's `block` with every `other_block` of the neighbourhoods it shares a node with.

    A pair of blocks is a tile. Each core is a separate neighbourhood with a negative id and is not paired with itself.
    """
    if cores is not None:
        homes = keep(
            homes.join(cores, "text_id", "left").withColumn(
                "home", F.coalesce(-1 - F.col("centre"), "home")
            )
        )
    neighbourhood = F.struct(
        "home", F.coalesce("parts", F.lit(1)).alias("parts")
    ).alias("own")
    assignments = lookup(
        homes,
        _find_oversized_neighbourhoods(homes, forest).drop("centre"),
        "home",
        "left",
    ).select("text_id", neighbourhood)
    assigned_members = keep(members.join(assignments, "text_id"), slot="placed")

    block = F.xxhash64("own.home", F.pmod(F.xxhash64("text_id"), F.col("own.parts")))
    block_cols = ("block", "other_block")
    return (
        lookup(
            assigned_members,
            assigned_members.groupBy("node").agg(F.collect_set("own").alias("present")),
            "node",
        )
        .groupBy("text_id", "own")
        .agg(F.array_distinct(F.flatten(F.collect_list("present"))).alias("present"))
        .withColumn("other", F.explode("present"))
        .filter((F.col("own.home") >= 0) | (F.col("other") != F.col("own")))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("other.parts") - 1)))
        .select(
            "text_id",
            block.alias("block"),
            F.xxhash64("other.home", "part").alias("other_block"),
        )
        .withColumns(
            {"low_block": F.least(*block_cols), "high_block": F.greatest(*block_cols)}
        )
    )


def _build_duplicate_clusters(
    texts: DataFrame, tile_results: DataFrame, keep: ScratchStore
) -> DataFrame:
    """Return texts with an exact or near duplicate, with their `n_links`, cluster size and representative (`leader`)."""
    link_counts = tile_results.groupBy("text_id").agg(F.sum("links").alias("links"))
    roots = connected_components(
        tile_results.select("text_id", "root").toDF("node", "other"), keep
    )
    members = keep(
        texts.join(link_counts, "text_id", "left")
        .withColumn("n_links", F.col("copies") - 1 + F.zeroifnull("links"))
        .filter(F.col("n_links") > 0)
        .join(roots.withColumnRenamed("node", "text_id"), "text_id", "left")
        .select(
            "digest",
            "first_id",
            "copies",
            "n_links",
            F.coalesce("root", "text_id").alias("root"),
        )
    )
    leader = F.min(
        F.struct(F.isnull("first_id").alias("unnamed"), "first_id", "digest")
    )
    summaries = members.groupBy("root").agg(
        leader.alias("leader"), F.sum("copies").alias("class_size")
    )
    return lookup(members, summaries, "root").select(
        "digest", "n_links", "leader", "class_size"
    )
