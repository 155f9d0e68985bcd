"""Approximate aggregations using fixed-size sketches, built per task and merged by Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.calendar import month_start
from tallyfold.operators.joins import lookup
from tallyfold.plans.retail.model import (
    distinct_orders,
    select_order_lines,
    order_totals,
    join_lines_to_orders,
    product_categories,
)

# A HyperLogLog sketch of 2^14 registers has a standard error of about 0.8%.
_REGISTER_BITS = 14
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def buyer_sketches(
    products: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Return (category_id, order_month, buyers), where `buyers` is a mergeable HyperLogLog sketch of customer ids."""
    month = month_start(F.col("order_day")).alias("order_month")
    customer_orders = distinct_orders(orders).select("order_id", "customer_id", month)
    lines = join_lines_to_orders(customer_orders.dropna(), items, "product_id")
    return (
        lookup(
            lines,
            product_categories(products).dropna(),
            "product_id",
            key_source=select_order_lines(items),
        )
        .groupBy("category_id", "order_month")
        .agg(F.hll_sketch_agg("customer_id", _REGISTER_BITS).alias("buyers"))
    )


def distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per category, both monthly and across all months, using only `buyer_sketches`."""
    return sketches.groupingSets(
        [["category_id", "order_month"], ["category_id"]], "category_id", "order_month"
    ).agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_buyers"))


def order_value_quantiles(
    orders: DataFrame, items: DataFrame, accuracy: int = 5000
) -> DataFrame:
    """Estimate each month's p50, p90 and p99 order value, with a relative rank error of at most 1 / `accuracy`."""
    return (
        order_totals(orders, items)
        .filter(F.col("revenue").isNotNull())
        .groupBy(month_start(F.col("order_day")).alias("order_month"))
        .agg(
            F.count("*").alias("order_count"),
            F.percentile_approx("revenue", list(_QUANTILES.values()), accuracy).alias(
                "values"
            ),
        )
        .select(
            "order_month",
            "order_count",
            *(F.col("values")[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )


def heavy_products(items: DataFrame, min_share: float = 0.0025) -> DataFrame:
    """Return the heavy hitters: products that account for at least `min_share` of all order lines.

    A frequent-items sketch finds a few hundred candidates with no false negatives, and a second pass counts only
    those. Neither pass stores or shuffles a counter for every product.
    """
    product_ids = select_order_lines(items).select("product_id").dropna()
    candidates = product_ids.stat.freqItems(["product_id"], min_share).first()[0]
    # Non-candidate products are grouped under a null key, which is needed only for the total.
    candidate_id = F.when(F.col("product_id").isin(candidates), F.col("product_id"))
    counts = product_ids.groupBy(candidate_id.alias("product_id")).agg(
        F.count("*").alias("approx_lines")
    )
    return (
        counts.agg(
            F.collect_list(F.struct("*")).alias("candidates"),
            F.sum("approx_lines").alias("total_lines"),
        )
        .select(F.inline("candidates"), "total_lines")
        .filter(
            F.col("product_id").isNotNull()
            & (F.col("approx_lines") >= min_share * F.col("total_lines"))
        )
    )
