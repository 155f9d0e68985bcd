"""Customer analytics: frequent customers, customer value, cohort retention and households.

A guest checkout account can hold a large share of all orders. To avoid join skew, orders are always aggregated per
customer before they are joined to the customers table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.functions.calendar import month_start, calendar_months_between
from tallyfold.functions.money import percent
from tallyfold.operators.components import connected_components
from tallyfold.operators.joins import lookup
from tallyfold.plans.retail.model import (
    distinct_lines,
    distinct_orders,
    select_order_lines,
    select_orders,
    order_totals,
    product_categories,
    sum_money,
)


def frequent_customers(
    customers: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    year: int = 2013,
    month: int = 8,
    threshold: int = 5,
    per: str = "line",
    totals: DataFrame | None = None,
) -> DataFrame:
    """Return customers with more than `threshold` order lines in the given month, sorted by descending count.

    Set `per` to "order" to count orders instead. Pass `totals` to reuse precomputed `order_totals` for all orders.
    """
    count_column = {"line": "purchase_count", "order": "distinct_orders"}[per]
    if totals is None:
        # The string prefix filter is pushed down to the scan; the parsed date filter then drops invalid dates.
        month_orders = orders.filter(
            F.col("order_date").cast("string").startswith(f"{year:04d}-{month:02d}-")
        )
        month_totals = order_totals(
            month_orders, items, where=F.col("order_day").isNotNull()
        )
    else:
        month_totals = totals.filter(
            (F.year("order_day") == year) & (F.month("order_day") == month)
        )
    return (
        month_totals.groupBy("customer_id")
        .agg(
            F.sum("lines").alias("purchase_count"),
            F.count("*").alias("distinct_orders"),
        )
        .filter(F.col(count_column) > threshold)
        .join(customers, "customer_id")
        .select(
            "customer_id",
            "customer_fname",
            "customer_lname",
            "purchase_count",
            "distinct_orders",
        )
        .orderBy(F.desc(count_column), "customer_id")
    )


def customer_value(
    customers: DataFrame, products: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Return each customer's order count, first and last order dates, revenue and most purchased category.

    Orders and order lines are deduplicated first.
    """
    customer_orders = distinct_orders(orders, where=F.col("customer_id").isNotNull())
    activity = customer_orders.groupBy("customer_id").agg(
        F.count("*").alias("order_count"),
        F.min("order_day").alias("first_day"),
        F.max("order_day").alias("last_day"),
    )

    raw_lines = select_order_lines(items)
    lines = distinct_lines(items).select("order_id", "product_id", "subtotal")
    lines = lookup(
        lines,
        customer_orders.select("order_id", "customer_id"),
        "order_id",
        key_source=raw_lines,
    )
    lines = lookup(
        lines, product_categories(products), "product_id", "left", key_source=raw_lines
    )
    sort_key = F.when(
        F.col("category_id").isNotNull(), F.struct(-F.col("lines"), "category_id")
    )
    spending = (
        lines.groupBy("customer_id", "category_id")
        .agg(F.sum("subtotal").alias("revenue"), F.count("*").alias("lines"))
        .groupBy("customer_id")
        .agg(
            sum_money("revenue").alias("revenue"),
            F.min(sort_key)["category_id"].alias("favourite_category_id"),
        )
    )
    return (
        customers.join(activity, "customer_id", "left")
        .join(spending, "customer_id", "left")
        .select(
            "customer_id",
            F.zeroifnull("order_count").alias("order_count"),
            "first_day",
            "last_day",
            F.zeroifnull("revenue").alias("revenue"),
            "favourite_category_id",
        )
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by the month of their first order."""
    # Collecting distinct months keeps each customer's set small regardless of order count.
    active_months = (
        select_orders(orders)
        .filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.collect_set(month_start(F.col("order_day"))).alias("months"))
        .select(F.array_min("months").alias("cohort_month"), "months")
        .select("cohort_month", F.explode("months").alias("month"))
    )
    return (
        active_months.groupBy(
            "cohort_month",
            calendar_months_between(F.col("cohort_month"), F.col("month")).alias(
                "months_since"
            ),
        )
        .agg(F.count("*").alias("active_customers"))
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
        .withColumn(
            "retention_percent",
            percent(F.col("active_customers"), F.col("cohort_size")),
        )
    )


def households(customers: DataFrame) -> DataFrame:
    """Group accounts into households using connected components over shared email and street addresses.

    Each account is linked only to the lowest customer ID with the same value, so the edge count stays linear even
    when millions of accounts share a placeholder.
    """

    def normalize(name: str) -> Column:
        return F.nullif(F.lower(F.trim(name)), F.lit(""))

    # Length-prefix the zip code so that different addresses cannot concatenate to the same key.
    zipcode = normalize("customer_zipcode")
    email = F.concat(F.lit("@"), normalize("customer_email"))
    address = F.concat(
        F.length(zipcode), F.lit(":"), zipcode, normalize("customer_street")
    )
    contacts = customers.select(
        F.col("customer_id").alias("node"),
        F.explode(F.array(email, address)).alias("contact"),
    )
    contacts = contacts.filter(F.col("contact").isNotNull())
    contact_stats = contacts.groupBy("contact").agg(
        F.min("node").alias("other"), F.count("*").alias("holders")
    )
    edges = lookup(
        contacts, contact_stats.filter(F.col("holders") > 1).drop("holders"), "contact"
    )

    components = connected_components(edges).toDF("customer_id", "household_id")
    sizes = components.groupBy("household_id").agg(
        (F.count("*") + 1).alias("household_size")
    )
    members = lookup(components, sizes, "household_id").unionByName(
        sizes.withColumn("customer_id", F.col("household_id"))
    )
    return customers.join(members, "customer_id", "left").select(
        "customer_id",
        F.coalesce("household_id", "customer_id").alias("household_id"),
        F.coalesce("household_size", F.lit(1)).alias("household_size"),
    )
