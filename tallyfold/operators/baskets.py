"""Exact item co-occurrence counts that avoid quadratic cost on very large baskets.

Narrow baskets (at most `width` rows) are collected into arrays, and each row yields fewer than `width` pairs. Items
that appear in exactly the same wide baskets form a group, and wide baskets are processed by group: two identical
baskets of any size reduce to one row each. A group's largest baskets are excluded from pair generation and handled by
membership joins. The rest are paired in tiles of about `width` by `width` groups, distributed across tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.operators.groups import split_by_group_size
from tallyfold.operators.joins import lookup
from tallyfold.operators.ranking import top_n_per_group
from tallyfold.sources.storage import materialize

MaterializeFn = Callable[[DataFrame], DataFrame]

_GROUP_PAIR = ["group", "other"]


@dataclass(frozen=True)
class Baskets:
    """Baskets split by size into narrow and wide.

    `narrow` has one sorted `items` array per basket. `wide` has columns (basket, size, item), or is None if there are
    no wide baskets. `total` is the overall basket count, and `store` materializes intermediate DataFrames.
    """

    narrow: DataFrame
    wide: DataFrame | None
    total: int
    width: int
    store: MaterializeFn


def build_baskets(
    df: DataFrame,
    basket_col: str,
    item_col: str,
    width: int = 256,
    min_rows: int = 1,
    store: MaterializeFn = materialize,
) -> Baskets:
    """Build baskets of distinct items, ignoring rows with a null basket or item.

    Items with fewer than `min_rows` rows are pruned, since they cannot be in a pair that shares that many baskets.
    Their baskets still count towards the total.
    """
    basket_items = df.select(
        F.col(basket_col).alias("basket"), F.col(item_col).alias("item")
    ).dropna()
    narrow, wide = split_by_group_size(basket_items, "basket", width)
    if min_rows > 1:
        rare_items = store(
            basket_items.groupBy("item").count().filter(F.col("count") < min_rows)
        )
        frequent_item = F.when(F.col("count").isNull(), F.col("item")).alias("item")
        narrow, wide = (
            subset
            and lookup(
                subset, rare_items, "item", "left", key_source=basket_items
            ).select("basket", frequent_item)
            for subset in (narrow, wide)
        )
    narrow = store(
        narrow.groupBy("basket")
        .agg(F.sort_array(F.collect_set("item")).alias("items"))
        .select("items")
    )
    if wide is None:
        return Baskets(narrow, None, narrow.count(), width, store)
    deduplicated = store(wide.distinct())
    basket_sizes = deduplicated.groupBy("basket").agg(F.count("item").alias("size"))
    wide = store(lookup(deduplicated.dropna(), basket_sizes, "basket"))
    return Baskets(narrow, wide, narrow.count() + basket_sizes.count(), width, store)


def item_counts(baskets: Baskets) -> DataFrame:
    """Count the baskets that contain each item, as (item, baskets)."""
    items = baskets.narrow.select(F.explode("items").alias("item"))
    if baskets.wide is not None:
        items = items.union(baskets.wide.select("item"))
    return items.groupBy("item").agg(F.count("*").alias("baskets"))


def narrow_cooccurrences(baskets: Baskets) -> DataFrame:
    """Count co-occurrences in narrow baskets only, as (item, partner, shared) in both directions."""
    forward_pair = F.struct("item", "partner")
    reverse_pair = F.struct(
        F.col("partner").alias("item"), F.col("item").alias("partner")
    )
    return _count_narrow_pairs(baskets).select(
        F.inline(F.array(forward_pair, reverse_pair)), "shared"
    )


def frequent_pairs(baskets: Baskets, min_support: int) -> DataFrame:
    """Return (item, partner, shared), with item < partner, for pairs that share at least `min_support` baskets.

    A frequent pair either co-occurs in a narrow basket, or its two groups share at least `min_support` wide baskets.
    The smallest of those cannot be among either group's `min_support` - 1 largest, so the largest are skipped during
    candidate generation and only probed afterwards. A group pair is expanded into item pairs only if all of them are
    frequent.
    """
    is_frequent = F.col("shared") >= min_support
    if baskets.wide is None:
        return _count_narrow_pairs(baskets).filter(is_frequent)

    item_groups, memberships = _group_items_by_basket_set(baskets)
    skipped, remaining = _split_off_largest(baskets, memberships, min_support - 1)
    narrow_pairs = baskets.store(
        _with_groups(baskets.store(_count_narrow_pairs(baskets)), item_groups)
    )
    narrow_pairs = narrow_pairs.withColumns(
        {"group": F.least(*_GROUP_PAIR), "other": F.greatest(*_GROUP_PAIR)}
    )
    candidates = baskets.store(
        _generate_tiled_pairs(remaining, remaining, baskets.width)
        .withColumn("shared", F.lit(1))
        .union(narrow_pairs.select(*_GROUP_PAIR, F.lit(0)))
        .filter(F.col("group") < F.col("other"))
        .groupBy(_GROUP_PAIR)
        .agg(F.sum("shared").alias("shared"))
    )
    wide_counts = baskets.store(
        candidates.union(_shared_skipped_baskets(candidates, skipped, memberships))
        .union(memberships.select("group", "group", F.lit(1)))
        .groupBy(_GROUP_PAIR)
        .agg(F.sum("shared").alias("shared"))
    )

    combined_counts = lookup(
        narrow_pairs,
        wide_counts.withColumnRenamed("shared", "also"),
        _GROUP_PAIR,
        "left",
    )
    expanded = baskets.store(
        lookup(item_groups, wide_counts.filter(is_frequent), "group")
    )
    expanded = lookup(expanded, item_groups.toDF("partner", "other"), "other").filter(
        F.col("item") != F.col("partner")
    )
    return (
        combined_counts.select(
            "item", "partner", (F.col("shared") + F.zeroifnull("also")).alias("shared")
        )
        .union(
            expanded.select(
                F.least("item", "partner"), F.greatest("item", "partner"), "shared"
            )
        )
        .filter(is_frequent)
        .groupBy("item", "partner")
        .agg(F.max("shared").alias("shared"))
    )


def partner_counts(baskets: Baskets, cooccurrences: DataFrame) -> DataFrame:
    """Count the distinct items that co-occur with each item, as (item, partners).

    `cooccurrences` is the materialized result of `narrow_cooccurrences`. The size of the union of a group's wide
    baskets is computed once: the size of its largest basket, plus the sizes of the groups it co-occurs with only
    outside that basket. Each item then adds its narrow-basket partners that are not in the union.
    """
    if baskets.wide is None:
        return cooccurrences.groupBy("item").agg(F.count("*").alias("partners"))

    item_groups, memberships = _group_items_by_basket_set(baskets)
    largest, remaining = _split_off_largest(baskets, memberships, 1)

    def drop_pairs_in_largest(pairs: DataFrame) -> DataFrame:
        with_largest = lookup(pairs, largest.select("group", "basket"), "group", "left")
        basket_members = memberships.select("basket", F.col("group").alias("other"))
        return lookup(
            with_largest, basket_members, ["basket", "other"], "left_anti"
        ).drop("basket")

    wide_pairs = baskets.store(
        drop_pairs_in_largest(
            baskets.store(
                _generate_tiled_pairs(remaining, memberships, baskets.width).distinct()
            )
        )
    )
    union_sizes = (
        lookup(
            wide_pairs,
            item_groups.groupBy("group").count().toDF("other", "size"),
            "other",
        )
        .select("group", "size")
        .union(largest.select("group", "size"))
        .groupBy("group")
        .agg((F.sum("size") - 1).alias("partners"))
    )
    narrow_counts = baskets.store(
        _with_groups(cooccurrences, item_groups).groupBy("item", *_GROUP_PAIR).count()
    )
    narrow_only = lookup(
        drop_pairs_in_largest(narrow_counts),
        wide_pairs,
        _GROUP_PAIR,
        "left_anti",
        key_source=narrow_counts,
    )
    return (
        lookup(item_groups, union_sizes, "group")
        .select("item", "partners")
        .union(narrow_only.select("item", "count"))
        .groupBy("item")
        .agg(F.sum("partners").alias("partners"))
        .filter(F.col("partners") > 0)
    )


def _count_narrow_pairs(baskets: Baskets) -> DataFrame:
    subsequent_items = F.slice("items", F.col("position") + 2, F.size("items"))
    return (
        baskets.narrow.select("items", F.posexplode("items").alias("position", "item"))
        .select("item", F.explode(subsequent_items).alias("partner"))
        .groupBy("item", "partner")
        .agg(F.count("*").alias("shared"))
    )


def _group_items_by_basket_set(baskets: Baskets) -> tuple[DataFrame, DataFrame]:
    """Group the items that appear in exactly the same wide baskets.

    Returns the mapping (item, group) and the memberships (basket, group, size, groups), where `size` and `groups` are
    the basket's item and group counts. A basket set is identified by a 128-bit checksum, since an item may appear in
    too many baskets to collect. A group's id is its smallest item.
    """
    checksum = F.struct(
        *(
            F.bit_xor(F.xxhash64(F.lit(half), "basket")).alias(half)
            for half in ("low", "high")
        )
    )
    item_checksums = baskets.store(
        baskets.wide.groupBy("item").agg(checksum.alias("set"))
    )
    group_ids = item_checksums.groupBy("set").agg(F.min("item").alias("group"))
    item_groups = baskets.store(
        lookup(item_checksums, group_ids, "set").select("item", "group")
    )
    memberships = lookup(
        baskets.wide.withColumnRenamed("item", "group"),
        group_ids.select("group"),
        "group",
        "left_semi",
    )
    group_counts = memberships.groupBy("basket").agg(F.count("*").alias("groups"))
    return item_groups, baskets.store(
        lookup(memberships, group_counts, "basket", key_source=baskets.wide)
    )


def _with_groups(pairs: DataFrame, item_groups: DataFrame) -> DataFrame:
    """Add the item's group as `group` and the partner's as `other` to materialized `pairs`.

    Both columns are null if either item has no group.
    """
    joined = lookup(pairs, item_groups, "item", "left")
    joined = lookup(
        joined,
        item_groups.toDF("partner", "other"),
        "partner",
        "left",
        key_source=pairs,
    )
    has_both_groups = F.col("group").isNotNull() & F.col("other").isNotNull()
    return joined.withColumns(
        {name: F.when(has_both_groups, F.col(name)) for name in _GROUP_PAIR}
    )


def _split_off_largest(
    baskets: Baskets, memberships: DataFrame, n: int
) -> tuple[DataFrame, DataFrame]:
    """Split memberships into each group's `n` largest baskets, ranked by group count, and the remainder."""
    largest = baskets.store(
        top_n_per_group(memberships, "group", [F.desc("groups"), "basket"], n)
    )
    return largest, memberships.join(largest, ["basket", "group"], "left_anti")


def _generate_tiled_pairs(left: DataFrame, right: DataFrame, width: int) -> DataFrame:
    """Generate (group, other) pairs of different groups in the same basket. Each tile has its own join key."""

    def replicate_blocks(
        memberships: DataFrame, block_col: str, replica_col: str, output_col: str
    ) -> DataFrame:
        num_blocks = F.ceil(F.col("groups") / width)
        return (
            memberships.groupBy(
                "basket",
                "groups",
                F.pmod(F.xxhash64("group"), num_blocks).alias(block_col),
            )
            .agg(F.collect_list("group").alias(output_col))
            .select(
                "basket",
                block_col,
                output_col,
                F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias(replica_col),
            )
        )

    return (
        replicate_blocks(left, "row", "column", "ones")
        .join(
            replicate_blocks(right, "column", "row", "others").hint("merge"),
            ["basket", "row", "column"],
        )
        .select(F.explode("ones").alias("group"), "others")
        .select("group", F.explode("others").alias("other"))
        .filter(F.col("group") != F.col("other"))
    )


def _shared_skipped_baskets(
    pairs: DataFrame, skipped: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Return (group, other, 1) for each basket that contains both groups and was skipped for at least one of them."""
    skipped_by_group = skipped.groupBy("group").agg(
        F.collect_list("basket").alias("of_group")
    )
    joined = lookup(pairs, skipped_by_group, "group", "left")
    joined = lookup(
        joined,
        skipped_by_group.toDF("other", "of_other"),
        "other",
        "left",
        key_source=pairs,
    )
    group_baskets, other_baskets = (
        F.coalesce(name, F.array()) for name in ("of_group", "of_other")
    )
    probes = joined.withColumn(
        "basket", F.explode(F.array_union(group_baskets, other_baskets))
    ).select(
        *_GROUP_PAIR,
        "basket",
        F.when(F.array_contains(group_baskets, F.col("basket")), F.col("other"))
        .otherwise(F.col("group"))
        .alias("member"),
    )
    basket_members = memberships.select("basket", F.col("group").alias("member"))
    matches = lookup(probes, basket_members, ["basket", "member"], "left_semi")
    return matches.select(*_GROUP_PAIR, F.lit(1).alias("shared"))
