"""Common extracts and aggregates over the retail tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions.calendar import month_start
from tallyfold.functions.money import percent
from tallyfold.operators.histogram import histogram
from tallyfold.operators.summaries import describe
from tallyfold.plans.retail.model import (
    CANCELED,
    SUSPECTED_FRAUD,
    select_order_lines,
    select_orders,
    order_totals,
    sum_money,
    with_department,
)
from tallyfold.sources.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEPARTMENTS,
    ITEMS,
    ORDERS,
    PRODUCTS,
    TEXT,
    columns,
)
from tallyfold.sources.tables import LiteralRows, from_rows, read_table, read_tables

# Maps each fulfilment stage to its order statuses.
STAGES = {
    "open": ("PENDING", "AWAITING_PAYMENT", "ON_HOLD"),
    "fulfilled": ("SHIPPED", "COMPLETE"),
    "lost": ("RETURNED", CANCELED, SUSPECTED_FRAUD),
}


def customer_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer names and locations, excluding email, password and street address."""
    return read_table(spark, data_dir, CUSTOMERS).select(
        "customer_id",
        "customer_lname",
        "customer_fname",
        "customer_city",
        "customer_state",
    )


def customer_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order rows per customer, returning 0 for customers with no orders."""
    counts = (
        select_orders(read_table(spark, data_dir, ORDERS))
        .groupBy("customer_id")
        .count()
    )
    customers = read_table(spark, data_dir, CUSTOMERS)
    return customers.join(counts, "customer_id", "left").select(
        "customer_id", F.zeroifnull("count").alias("order_count")
    )


def top_customers(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top `count` customers by revenue, breaking ties by lowest customer ID."""
    totals = order_totals(
        *read_tables(spark, data_dir, ORDERS, ITEMS),
        where=F.col("customer_id").isNotNull(),
    )
    revenue = totals.groupBy("customer_id").agg(sum_money("revenue").alias("revenue"))
    return revenue.orderBy(F.desc("revenue"), "customer_id").limit(count)


def price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products table without the description and image columns."""
    return read_table(spark, data_dir, PRODUCTS).drop(
        "product_description", "product_image"
    )


def price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum, mean and maximum product price as a single row."""
    return read_table(spark, data_dir, PRODUCTS).agg(
        F.min("product_price").alias("min_price"),
        F.avg(F.col("product_price").cast("double")).alias("mean_price"),
        F.max("product_price").alias("max_price"),
    )


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of product prices with ten equal-width bins."""
    cents = read_table(spark, data_dir, PRODUCTS).select(
        (F.col("product_price") * 100).cast("bigint").alias("cents")
    )
    return histogram(cents, [], "cents", unit=100, product_count=F.lit(1))


def premium_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products priced above the overall mean."""
    products = read_table(spark, data_dir, PRODUCTS).select(
        "product_id", "product_name", "product_price"
    )
    return products.filter(
        F.col("product_price") > products.agg(F.avg("product_price")).scalar()
    )


def category_mean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean list price per category ID."""
    by_category = read_table(spark, data_dir, PRODUCTS).groupBy("product_category_id")
    return by_category.agg(
        F.avg(F.col("product_price").cast("double")).alias("mean_price")
    )


def category_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products per category, excluding unknown and empty categories."""
    categories, products = read_tables(spark, data_dir, CATEGORIES, PRODUCTS)
    counts = products.groupBy("product_category_id").agg(
        F.count("*").alias("product_count")
    )
    joined = categories.join(
        counts, categories["category_id"] == counts["product_category_id"]
    )
    return joined.select("category_id", "category_name", "product_count")


def product_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with their category and department names, excluding products where either is unmatched."""
    departments, categories, products = read_tables(
        spark, data_dir, DEPARTMENTS, CATEGORIES, PRODUCTS
    )
    catalogue = products.select(
        "product_id", "product_name", F.col("product_category_id").alias("category_id")
    )
    hierarchy = with_department(catalogue, departments, categories)
    return hierarchy.select(
        "department_name", "category_name", "product_id", "product_name"
    )


def subtotal_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order line with `expected` (quantity * unit price) and `difference` (subtotal - expected)."""
    expected = F.col("quantity") * F.col("unit_price")
    lines = select_order_lines(read_table(spark, data_dir, ITEMS)).select(
        "order_item_id", "quantity", "unit_price", "subtotal"
    )
    return lines.withColumns(
        {"expected": expected, "difference": F.col("subtotal") - expected}
    )


def realised_unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's average selling price as revenue divided by units sold."""
    lines = select_order_lines(read_table(spark, data_dir, ITEMS)).dropna(
        subset=["quantity", "subtotal"]
    )
    unit_price = F.try_divide(F.sum("subtotal").cast("double"), F.sum("quantity"))
    return lines.groupBy("product_id").agg(unit_price.alias("unit_price"))


def line_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute descriptive statistics for order line quantities, subtotals and unit prices."""
    return describe(
        select_order_lines(read_table(spark, data_dir, ITEMS)),
        [],
        ["quantity", "subtotal", "unit_price"],
    )


def suspected_fraud_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order rows marked as suspected fraud."""
    return read_table(spark, data_dir, ORDERS).filter(
        F.col("order_status") == SUSPECTED_FRAUD
    )


def open_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count of order rows awaiting fulfilment as a single row."""
    open_orders = read_table(spark, data_dir, ORDERS).filter(
        F.col("order_status").isin(*STAGES["open"])
    )
    return open_orders.agg(F.count("*").alias("open_orders"))


def orders_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order rows per fulfilment stage. Unknown statuses map to a null stage."""
    pairs = [
        (status, stage) for stage, statuses in STAGES.items() for status in statuses
    ]
    stages = from_rows(
        spark,
        LiteralRows(pairs, ["order_status", "stage"]),
        columns(order_status=TEXT, stage=TEXT),
    )
    counts = read_table(spark, data_dir, ORDERS).groupBy("order_status").count()
    return (
        counts.join(stages, "order_status", "left")
        .groupBy("stage")
        .agg(F.sum("count").alias("order_count"))
    )


def orders_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order rows per calendar year."""
    by_year = select_orders(read_table(spark, data_dir, ORDERS)).groupBy(
        F.year("order_day").alias("year_num")
    )
    return by_year.agg(F.count("*").alias("order_count"))


def orders_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order rows per hour of day, without time zone conversion."""
    hour = F.hour(F.col("order_date").try_cast("timestamp_ntz")).alias("hour_num")
    return (
        read_table(spark, data_dir, ORDERS)
        .groupBy(hour)
        .agg(F.count("*").alias("order_count"))
    )


def cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of cancelled order rows per month."""
    month = month_start(F.col("order_day")).alias("order_month")
    by_month = select_orders(read_table(spark, data_dir, ORDERS)).groupBy(month)
    return by_month.agg(
        percent(F.count_if(F.col("order_status") == CANCELED), F.count("*")).alias(
            "cancelled_percent"
        )
    )


def largest_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order with the highest revenue, breaking ties by highest order ID."""
    totals = order_totals(*read_tables(spark, data_dir, ORDERS, ITEMS))
    largest = totals.agg(
        F.max_by(
            F.struct("order_id", "order_day", "revenue"),
            F.struct("revenue", "order_id"),
        ).alias("row")
    )
    return largest.dropna().select("row.*")
