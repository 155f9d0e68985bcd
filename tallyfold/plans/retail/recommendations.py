"""Cluster-based product recommendations.

Customers and products are clustered by label propagation over the purchase graph; `taste` holds the cluster label.
Products are ranked by popularity within the customer's cluster, with global popularity as the prior. Every step is
linear in the number of purchases: no customer pairs or product pairs are generated, and no customer is scored against
the whole catalogue.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.operators.joins import repartition_by_key, lookup
from tallyfold.operators.ranking import top_n_per_group, running_totals
from tallyfold.plans.retail.model import (
    distinct_orders,
    select_order_lines,
    join_lines_to_orders,
)
from tallyfold.sources.storage import ScratchStore, materialize, scratch_tables

# Weight of the global popularity prior, as a pseudo-count of customers in the cluster.
_PRIOR_CUSTOMERS = 10
_POSITIONS_PER_ROW = 4096

# Purchases have one row per customer and product, so either column can salt the hot keys of the other.
_lookup_by_customer = partial(lookup, key="customer_id", spread_by="product_id")
_lookup_by_product = partial(lookup, key="product_id", spread_by="customer_id")


def recommend(
    products: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    cutoff_date: dt.date = dt.date(2014, 4, 1),
    top_n: int = 10,
    num_iterations: int = 1,
) -> DataFrame:
    """Return the `top_n` unpurchased catalogue products for each customer with purchases before `cutoff_date`."""
    catalogue = products.select("product_id")
    with scratch_tables(products.sparkSession) as checkpoint:
        purchases = checkpoint(_count_purchases(catalogue, orders, items, cutoff_date))
        buyer_counts = purchases.groupBy("product_id").agg(F.count("*").alias("buyers"))
        popularity = checkpoint(
            catalogue.join(buyer_counts, "product_id", "left").fillna(0, "buyers")
        )
        customer_count = purchases.select("customer_id").distinct().count()
        customer_clusters = checkpoint(
            _cluster_customers(purchases, popularity, customer_count, num_iterations)
        )

        prior = F.col("buyers") * (_PRIOR_CUSTOMERS / max(customer_count, 1))
        labelled_purchases = _lookup_by_customer(
            purchases, customer_clusters.select("customer_id", "taste")
        )
        cluster_buyer_counts = labelled_purchases.groupBy("taste", "product_id").count()
        cluster_scores = _lookup_by_product(
            cluster_buyer_counts, popularity, key_source=purchases, spread_by="taste"
        ).select("taste", "product_id", (F.col("count") + prior).alias("score"))
        global_scores = popularity.select(
            F.lit(None).alias("taste"), "product_id", prior.alias("score")
        )

        candidates = _select_top_candidates(
            cluster_scores.union(global_scores),
            customer_clusters,
            top_n,
            popularity.count(),
            checkpoint,
        )
        candidates_and_purchases = candidates.unionByName(
            purchases, allowMissingColumns=True
        )
        unpurchased = (
            repartition_by_key(
                candidates_and_purchases, ["customer_id", "product_id"], like=items
            )
            .groupBy("customer_id", "product_id")
            .agg(F.max("score").alias("score"), F.count("orders").alias("bought"))
            .filter(F.col("bought") == 0)
        )
        top_products = top_n_per_group(
            unpurchased,
            "customer_id",
            [F.desc("score"), "product_id"],
            top_n,
            "list_position",
        )
        return materialize(
            top_products.select("customer_id", "list_position", "product_id")
        )


def _count_purchases(
    catalogue: DataFrame, orders: DataFrame, items: DataFrame, cutoff_date: dt.date
) -> DataFrame:
    """Return (customer_id, product_id, orders): the distinct order count per customer and catalogue product."""
    training_orders = distinct_orders(
        orders,
        where=F.col("customer_id").isNotNull() & (F.col("order_day") < cutoff_date),
    )
    purchases = (
        join_lines_to_orders(
            training_orders.select("order_id", "customer_id"), items, "product_id"
        )
        .groupBy("customer_id", "product_id")
        .agg(F.count_distinct("order_id").alias("orders"))
    )
    return _lookup_by_product(
        purchases, catalogue, how="left_semi", key_source=select_order_lines(items)
    )


def _cluster_customers(
    purchases: DataFrame,
    popularity: DataFrame,
    customer_count: int,
    num_iterations: int,
) -> DataFrame:
    """Return (customer_id, taste, bought): each customer's cluster label and count of distinct products purchased.

    Purchases are weighted as in TF-IDF, so repeat purchases and products with few buyers count for more. The weights
    are integers, so their sums do not depend on row order.
    """
    idf = F.ceil(100 * F.log((customer_count + 1) / F.col("buyers")))
    weighted_purchases = (
        _lookup_by_product(purchases, popularity)
        .withColumn("weight", F.col("orders") * idf)
        .drop("buyers")
    )

    def select_top_label(label_col: str, weight_col: str) -> Column:
        # Break ties with the label's hash scaled to a fraction. A struct would also work, but forces a sort aggregate
        # instead of a hash aggregate.
        return F.max_by(
            label_col, F.col(weight_col) + F.hash(label_col) / 2**32
        ).alias("taste")

    customer_clusters = weighted_purchases.groupBy("customer_id").agg(
        select_top_label("product_id", "weight"), F.count("*").alias("bought")
    )
    for _ in range(num_iterations):
        product_clusters = (
            _lookup_by_customer(
                purchases, customer_clusters.select("customer_id", "taste")
            )
            .groupBy("product_id", "taste")
            .agg(F.sum("orders").alias("orders"))
            .groupBy("product_id")
            .agg(
                select_top_label("taste", "orders"),
                F.ceil(100 * F.max("orders") / F.sum("orders")).alias("purity"),
            )
        )
        customer_clusters = (
            _lookup_by_product(
                weighted_purchases, product_clusters, key_source=purchases
            )
            .groupBy("customer_id", "taste")
            .agg(
                F.sum(F.col("weight") * F.col("purity")).alias("weight"),
                F.count("*").alias("bought"),
            )
            .groupBy("customer_id")
            .agg(select_top_label("taste", "weight"), F.sum("bought").alias("bought"))
        )
    return customer_clusters


def _select_top_candidates(
    scores: DataFrame,
    customer_clusters: DataFrame,
    top_n: int,
    catalogue_size: int,
    checkpoint: ScratchStore,
) -> DataFrame:
    """Return (customer_id, product_id, score) candidates from the top of each customer's cluster ranking.

    Candidates from the global ranking are added if the cluster ranking is too short. Taking `top_n` more products than
    the customer has purchased guarantees that their best unpurchased products are included. All rankings share one
    sequence of row numbers, with the global ranking first.
    """
    sort_order = ["taste", F.desc("score"), "product_id"]
    ranked = checkpoint(
        running_totals(
            scores, sort_order, partial(checkpoint, slot="lists"), position=F.lit(1)
        ),
        slot="lists",
    )
    cluster_offsets = ranked.groupBy("taste").agg(
        F.min("position").alias("first"), F.count("*").alias("length")
    )
    candidate_limit = F.col("bought") + top_n

    def build_range(start: Column, length: Column) -> Column:
        return F.struct(
            start.alias("start"),
            (start + F.least(length, candidate_limit) - 1).alias("end"),
        )

    cluster_range = build_range(F.col("first"), F.col("length"))
    global_range = build_range(F.lit(1), F.lit(catalogue_size))
    ranges = F.when(
        F.col("length") >= candidate_limit, F.array(cluster_range)
    ).otherwise(F.array(cluster_range, global_range))
    # Explode positions in two stages to avoid building a huge array for a shared account with millions of purchases.
    candidate_positions = (
        lookup(customer_clusters, cluster_offsets, "taste")
        .select("customer_id", F.inline(ranges))
        .withColumn(
            "start", F.explode(F.sequence("start", "end", F.lit(_POSITIONS_PER_ROW)))
        )
        .withColumn("end", F.least("end", F.col("start") + (_POSITIONS_PER_ROW - 1)))
        .select("customer_id", F.explode(F.sequence("start", "end")).alias("position"))
    )
    return lookup(
        candidate_positions,
        ranked.drop("taste", "final_position"),
        "position",
        spread_by="customer_id",
    ).drop("position")
