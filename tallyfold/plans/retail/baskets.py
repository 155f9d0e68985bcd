"""Market basket analysis: frequent product pairs, product centrality and frequent category itemsets."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.operators import baskets
from tallyfold.operators.joins import lookup
from tallyfold.operators.pagerank import pagerank
from tallyfold.plans.retail.model import select_order_lines, product_categories
from tallyfold.sources.storage import materialize, scratch_tables


def frequent_product_pairs(items: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least `min_orders` orders, with their lift."""
    with scratch_tables(items.sparkSession) as store:
        orders = baskets.build_baskets(
            select_order_lines(items),
            "order_id",
            "product_id",
            min_rows=min_orders,
            store=store,
        )
        pairs = materialize(
            baskets.frequent_pairs(orders, min_orders).toDF(
                "product_a", "product_b", "shared_orders"
            )
        )
        counts = materialize(baskets.item_counts(orders))
    pair_stats = lookup(pairs, counts.toDF("product_a", "orders_a"), "product_a")
    pair_stats = lookup(
        pair_stats, counts.toDF("product_b", "orders_b"), "product_b", key_source=pairs
    )
    lift = F.col("shared_orders") / (
        F.col("orders_a").cast("double") * F.col("orders_b") / orders.total
    )
    return pair_stats.select(
        "product_a",
        "product_b",
        "shared_orders",
        "orders_a",
        "orders_b",
        lift.alias("lift"),
    )


def product_centrality(items: DataFrame) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph, with edges weighted by shared order count."""
    with scratch_tables(items.sparkSession) as store:
        orders = baskets.build_baskets(
            select_order_lines(items), "order_id", "product_id", store=store
        )
        edges = store(baskets.narrow_cooccurrences(orders))
        cliques = (
            None
            if orders.wide is None
            else orders.wide.withColumnsRenamed({"basket": "clique", "item": "node"})
        )
        scores = pagerank(edges.toDF("node", "target", "weight"), cliques).toDF(
            "product_id", "centrality"
        )
        degrees = materialize(
            baskets.partner_counts(orders, edges).toDF("product_id", "linked_products")
        )
    return degrees.join(scores, "product_id")


def category_itemsets(
    products: DataFrame,
    items: DataFrame,
    min_baskets: int = 5,
    min_support: Fraction = Fraction(2, 1000),
) -> DataFrame:
    """Return category itemsets that occur in at least `min_baskets` orders with support of at least `min_support`."""
    lines = select_order_lines(items).select("order_id", "product_id").dropna()
    # Basket size is bounded by the number of categories, regardless of the order's line count.
    order_baskets = materialize(
        lookup(lines, product_categories(products).dropna(), "product_id")
        .groupBy("order_id")
        .agg(F.collect_set("category_id").alias("items"))
        .select("items")
    )
    total_baskets = order_baskets.count()
    min_count = max(min_baskets, math.ceil(min_support * total_baskets))
    # FP-growth rounds support * basket count up; subtract 0.5 so floating-point error cannot raise the threshold.
    fp_growth = FPGrowth(minSupport=(min_count - 0.5) / max(total_baskets, min_count))
    return (
        fp_growth.fit(order_baskets)
        .freqItemsets.filter(F.col("freq") >= min_count)
        .select(
            F.array_join(F.sort_array("items").cast("array<string>"), ",").alias(
                "category_ids"
            ),
            F.size("items").alias("set_size"),
            F.col("freq").alias("basket_count"),
            F.try_divide("freq", F.lit(total_baskets)).alias("support"),
        )
    )
