"""Revenue by order, period, product, category and department.

Revenue is always the stored line subtotal. Lines are pre-aggregated per order or per product before joining to a
larger table, so best sellers and very large orders do not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.functions.calendar import month_start
from tallyfold.functions.money import rounded_ratio
from tallyfold.operators.joins import (
    KeyProfile,
    deduplicate_with_counts,
    repartition_by_key,
    lookup,
)
from tallyfold.operators.ranking import rank_within, running_totals
from tallyfold.operators.summaries import with_share_of_total
from tallyfold.plans.retail.model import (
    CANCELED,
    SUSPECTED_FRAUD,
    distinct_orders,
    select_order_lines,
    order_totals,
    join_lines_to_orders,
    product_categories,
    sum_money,
    with_department,
    weight_by_copies,
)


def daily_totals(
    orders: DataFrame, items: DataFrame, totals: DataFrame | None = None
) -> DataFrame:
    """Return (order_day, revenue, orders, priced_lines) for orders that have lines; null dates form one group.

    If `order_totals` is already materialized for all orders, pass it as `totals`.
    """
    return (
        (order_totals(orders, items) if totals is None else totals)
        .groupBy("order_day")
        .agg(
            sum_money("revenue").alias("revenue"),
            F.count("*").alias("orders"),
            F.sum("priced_lines").alias("priced_lines"),
        )
    )


def average_order_revenue(daily_sales: DataFrame) -> DataFrame:
    """Compute the average revenue per order from `daily_totals`, as a single row."""
    return daily_sales.agg(_average_revenue(F.sum("revenue"), F.sum("orders")))


def daily_average_revenue(daily_sales: DataFrame) -> DataFrame:
    """Compute each day's average revenue per order from `daily_totals`; null dates sort first."""
    return daily_sales.select(
        "order_day", _average_revenue(F.col("revenue"), F.col("orders"))
    ).orderBy("order_day")


def monthly_average_revenue(
    daily_sales: DataFrame, per: Literal["line", "order"] = "line"
) -> DataFrame:
    """Compute each month's average revenue per priced line or per order from `daily_totals`; null dates sort first."""
    count_col = {"line": "priced_lines", "order": "orders"}[per]
    return (
        daily_sales.groupBy(
            F.year("order_day").alias("year_num"),
            F.month("order_day").alias("month_num"),
        )
        .agg(_average_revenue(F.sum("revenue"), F.sum(count_col)))
        .orderBy("year_num", "month_num")
    )


def product_totals(
    orders: DataFrame,
    items: DataFrame,
    excluded_statuses: Sequence[str] = (CANCELED, SUSPECTED_FRAUD),
    totals: DataFrame | None = None,
    line_keys: KeyProfile | None = None,
) -> DataFrame:
    """Aggregate sales per product id, as input to the product, category and department reports.

    `revenue` and `units` cover all orders, `status_revenue` those with a non-null status, and `net_revenue` those whose
    status is also not in `excluded_statuses`. Spark prunes the aggregates that a report does not use.

    If `order_totals` is already materialized for all orders, pass it as `totals`.
    """
    has_status = F.col("order_status").isNotNull()
    is_net = has_status & ~F.col("order_status").isin(list(excluded_statuses))
    flag_cols = "order_id", has_status.alias("has_status"), is_net.alias("is_net")
    order_flags = (
        deduplicate_with_counts(orders.select(*flag_cols), "order_id")
        if totals is None
        else totals.select(*flag_cols, "copies")
    )
    revenue = weight_by_copies("subtotal")
    return (
        join_lines_to_orders(
            order_flags,
            items,
            "product_id",
            "quantity",
            "subtotal",
            line_keys=line_keys,
        )
        .groupBy("product_id")
        .agg(
            sum_money(revenue).alias("revenue"),
            F.sum(weight_by_copies("quantity")).alias("units"),
            sum_money(F.when(F.col("has_status"), revenue)).alias("status_revenue"),
            sum_money(F.when(F.col("is_net"), revenue)).alias("net_revenue"),
            F.bool_or("has_status").alias("has_status"),
        )
    )


def product_revenue(products: DataFrame, totals: DataFrame) -> DataFrame:
    """Return the revenue of each catalogue product in `product_totals`, in descending order."""
    return (
        totals.join(products, "product_id")
        .select("product_id", "product_name", F.col("revenue").alias("total_revenue"))
        .orderBy(F.desc("total_revenue"), "product_id")
    )


def category_units(
    categories: DataFrame, products: DataFrame, totals: DataFrame
) -> DataFrame:
    """Compute each category's units sold and share of the total from `product_totals`, in descending order."""
    units = (
        totals.join(product_categories(products), "product_id")
        .groupBy("category_id")
        .agg(F.sum("units").alias("total_units"))
        .join(categories, "category_id")
        .select("category_id", "category_name", "total_units")
    )
    return with_share_of_total(units, "total_units", "unit_percent").orderBy(
        F.desc("total_units"), "category_id"
    )


def department_revenue(
    departments: DataFrame,
    categories: DataFrame,
    products: DataFrame,
    totals: DataFrame,
) -> DataFrame:
    """Rank departments by revenue from orders with a non-null status, using `product_totals`; include net revenue."""
    per_category = (
        totals.filter("has_status")
        .join(product_categories(products), "product_id")
        .groupBy("category_id")
        .agg(
            sum_money("status_revenue").alias("total_revenue"),
            sum_money("net_revenue").alias("net_revenue"),
        )
    )
    # An unpartitioned window is safe here: it holds one row per department, regardless of sales volume.
    revenue_window = Window.orderBy(F.desc("total_revenue"))
    return (
        per_category.join(categories, "category_id")
        .join(departments, F.col("category_department_id") == F.col("department_id"))
        .groupBy("department_id", "department_name")
        .agg(
            sum_money("total_revenue").alias("total_revenue"),
            sum_money("net_revenue").alias("net_revenue"),
        )
        .withColumn("revenue_rank", F.rank().over(revenue_window))
        .orderBy("revenue_rank", "department_id")
    )


def best_department(
    ranking: DataFrame, by: Literal["total_revenue", "net_revenue"] = "total_revenue"
) -> DataFrame:
    """The best-earning row of `department_revenue`; a tie goes to the smallest id."""
    return (
        ranking.select("department_id", "department_name", by)
        .orderBy(F.desc(by), "department_id")
        .limit(1)
    )


def abc_classes(
    products: DataFrame, totals: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by the cumulative share of higher-ranked products."""
    catalogue_totals = totals.select("product_id", "revenue").join(
        products, "product_id", "left_semi"
    )
    positive_totals = catalogue_totals.filter(F.col("revenue") > 0)
    ranked = running_totals(
        positive_totals,
        [F.desc("revenue"), "product_id"],
        sales_position=F.lit(1),
        cumulative_revenue=F.col("revenue"),
    )
    scaled_preceding_revenue = (F.col("cumulative_revenue") - F.col("revenue")) * 100
    total = F.col("final_cumulative_revenue")
    return ranked.select(
        "product_id",
        "revenue",
        "sales_position",
        "cumulative_revenue",
        F.when(scaled_preceding_revenue < total * a_percent, "A")
        .when(scaled_preceding_revenue < total * b_percent, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def top_products_by_category(
    categories: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    top_n: int = 3,
) -> DataFrame:
    """Return the `top_n` products by revenue for each category and month, including ties."""
    priced_items = items.filter(F.col("order_item_subtotal").isNotNull())
    catalogue = products.select(
        "product_id", F.col("product_category_id").alias("category_id"), "product_name"
    )
    monthly_revenue = (
        join_lines_to_orders(
            _order_months(orders), priced_items, "product_id", "subtotal"
        )
        .groupBy("order_month", "product_id")
        .agg(sum_money(weight_by_copies("subtotal")).alias("revenue"))
    )
    return (
        repartition_by_key(monthly_revenue, "product_id", like=items)
        .join(
            lookup(
                catalogue, categories.select("category_id"), "category_id", "left_semi"
            ),
            "product_id",
        )
        .withColumn(
            "revenue_rank",
            rank_within(["order_month", "category_id"], [F.desc("revenue")]),
        )
        .filter(F.col("revenue_rank") <= top_n)
        .select(
            "order_month",
            "category_id",
            "product_id",
            "product_name",
            "revenue",
            "revenue_rank",
        )
    )


def rollup(
    departments: DataFrame,
    categories: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    items: DataFrame,
) -> DataFrame:
    """Return monthly revenue, units and distinct order counts per category, per department and overall.

    A distinct count under ROLLUP would shuffle every line three times. Instead, lines are pre-aggregated to one row per
    order and category, and each order's first row overall and in each department is flagged. The flags are additive,
    so summing them gives the distinct counts.
    """
    lines = select_order_lines(items).select(
        "order_id", "product_id", "quantity", "subtotal"
    )
    enriched = with_department(
        lookup(lines, product_categories(products), "product_id"),
        departments,
        categories,
    )
    enriched = enriched.select(
        "order_id", "department_id", "category_id", "quantity", "subtotal"
    )
    enriched = lookup(enriched, _order_months(orders), "order_id", key_source=lines)

    previous_department = F.lag("department_id").over(
        Window.partitionBy("order_id").orderBy("department_id")
    )
    per_category = (
        enriched.groupBy("order_id", "order_month", "department_id", "category_id")
        .agg(
            sum_money(weight_by_copies("subtotal")).alias("revenue"),
            F.sum(weight_by_copies("quantity")).alias("units"),
        )
        .withColumn("previous_department", previous_department)
        .groupBy("order_month", "department_id", "category_id")
        .agg(
            sum_money("revenue").alias("revenue"),
            F.sum("units").alias("units"),
            F.count("*").alias("category_orders"),
            F.count_if(
                ~F.col("previous_department").eqNullSafe(F.col("department_id"))
            ).alias("department_orders"),
            F.count_if(F.col("previous_department").isNull()).alias("all_orders"),
        )
    )

    def select_by_level(
        overall: Column, department: Column, category: Column
    ) -> Column:
        rollup_level = F.grouping("department_id") + F.grouping("category_id")
        return (
            F.when(rollup_level == 2, overall)
            .when(rollup_level == 1, department)
            .otherwise(category)
        )

    group_cols = ["order_month", "department_id", "category_id"]
    return (
        per_category.groupingSets(
            [group_cols, group_cols[:2], group_cols[:1]], *group_cols
        )
        .agg(
            select_by_level(F.lit("all"), F.lit("department"), F.lit("category")).alias(
                "level_name"
            ),
            F.zeroifnull(sum_money("revenue")).alias("revenue"),
            F.zeroifnull(F.sum("units")).alias("units"),
            select_by_level(
                F.sum("all_orders"),
                F.sum("department_orders"),
                F.sum("category_orders"),
            ).alias("order_count"),
        )
        .select(
            "order_month",
            "level_name",
            "department_id",
            "category_id",
            "revenue",
            "units",
            "order_count",
        )
    )


def _average_revenue(revenue: Column, count: Column) -> Column:
    return rounded_ratio(revenue, count, 18, 2).alias("average_revenue")


def _order_months(orders: DataFrame) -> DataFrame:
    dated_orders = distinct_orders(orders).filter(F.col("order_day").isNotNull())
    return dated_orders.select(
        "order_id", month_start(F.col("order_day")).alias("order_month"), "copies"
    )
