"""Entry points for the retail queries, which read their input tables from a data directory.

Queries that write output take an `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyfold.operators.ranking import rows_at_maximum
from tallyfold.plans.retail import (
    baskets,
    customers,
    delivery,
    history,
    job,
    orders,
    predictions,
    recommendations,
    revenue,
    sketches,
    warehouse,
)
from tallyfold.sources import landed
from tallyfold.sources.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEPARTMENTS,
    ITEMS,
    LANDED_LINES,
    ORDERS,
    PRODUCTS,
    RETAIL_TABLES,
)
from tallyfold.sources.storage import new_temp_path, publish
from tallyfold.sources.tables import read_table, read_tables


def insights_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all retail reports and return the headline metrics."""
    return job.run(
        *read_tables(spark, data_dir, *RETAIL_TABLES),
        output_dir or new_temp_path(spark, "retail"),
    )["headline"]


def incremental_load_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the landed files into the tables, refresh all reports and return monthly revenue per department."""
    tables = read_tables(spark, data_dir, *RETAIL_TABLES, LANDED_LINES)
    return delivery.run(*tables, output_dir or new_temp_path(spark, "retail"))[
        "monthly_department_revenue"
    ]


def load_order_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the landed order-line files as a typed table, flagging malformed records."""
    parsed_items = landed.order_items(read_table(spark, data_dir, LANDED_LINES))
    return publish(
        parsed_items, output_dir or new_temp_path(spark, "load"), "landed_order_items"
    )


def load_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the landed catalogue files as a typed table, flagging malformed records."""
    parsed_products = landed.products(read_table(spark, data_dir, LANDED_LINES))
    return publish(
        parsed_products, output_dir or new_temp_path(spark, "load"), "landed_products"
    )


def upsert_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert all landed changes into the orders, and publish the result and the rejected records."""
    return orders.upsert(
        *read_tables(spark, data_dir, ORDERS, LANDED_LINES),
        output_dir or new_temp_path(spark, "orders"),
    )


def order_status_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each order's status history, with the validity period of each status."""
    tables = read_tables(spark, data_dir, ORDERS, LANDED_LINES)
    return history.publish_status_history(
        *tables, output_dir or new_temp_path(spark, "orders")
    )


def integrity_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count and publish the rows that the revenue reports would drop, double-count or misprice."""
    return warehouse.audit(
        *read_tables(spark, data_dir, *RETAIL_TABLES),
        output_dir or new_temp_path(spark, "audit"),
    )


def build_sales_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a denormalized fact table with one row per order line, partitioned by order month."""
    fact = warehouse.sales_fact(*read_tables(spark, data_dir, *RETAIL_TABLES))
    return warehouse.publish_sales_fact(
        fact, output_dir or new_temp_path(spark, "warehouse"), clustered=True
    )


def order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the orders table."""
    return orders.order_count(read_table(spark, data_dir, ORDERS))


def orders_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per status, with a control total."""
    return orders.count_by_status(read_table(spark, data_dir, ORDERS))


def large_cancelled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cancelled orders with a total above 1000."""
    return orders.large_orders(*read_tables(spark, data_dir, ORDERS, ITEMS))


def average_order_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average revenue per order."""
    return revenue.average_order_revenue(_daily_totals(spark, data_dir))


def daily_average_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average revenue per order for each day."""
    return revenue.daily_average_revenue(_daily_totals(spark, data_dir))


def monthly_average_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average revenue per order line for each month."""
    return revenue.monthly_average_revenue(_daily_totals(spark, data_dir))


def most_expensive_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all products tied for the highest price in the catalogue."""
    return rows_at_maximum(read_table(spark, data_dir, PRODUCTS), "product_price")


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue of each product with sales, in descending order."""
    return revenue.product_revenue(
        read_table(spark, data_dir, PRODUCTS), _product_totals(spark, data_dir)
    )


def category_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold per category and each category's share of the total."""
    return revenue.category_units(
        *read_tables(spark, data_dir, CATEGORIES, PRODUCTS),
        _product_totals(spark, data_dir),
    )


def category_unit_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's share of units sold for a pie chart, excluding null shares."""
    return category_units(spark, data_dir).dropna(subset="unit_percent")


def department_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank departments by revenue, reporting totals with and without cancelled and suspected-fraud orders."""
    dimension_tables = read_tables(spark, data_dir, DEPARTMENTS, CATEGORIES, PRODUCTS)
    return revenue.department_revenue(
        *dimension_tables, _product_totals(spark, data_dir)
    )


def top_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the department with the highest revenue."""
    return revenue.best_department(department_revenue(spark, data_dir))


def top_net_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the department with the highest revenue, excluding cancelled and suspected-fraud orders."""
    return revenue.best_department(
        department_revenue(spark, data_dir), by="net_revenue"
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue, units and order counts per category, per department and overall."""
    return revenue.rollup(
        *read_tables(spark, data_dir, DEPARTMENTS, CATEGORIES, PRODUCTS, ORDERS, ITEMS)
    )


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products by revenue for each category and month."""
    return revenue.top_products_by_category(
        *read_tables(spark, data_dir, CATEGORIES, PRODUCTS, ORDERS, ITEMS)
    )


def abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products by cumulative revenue share: A for the first 80%, B for the next 15% and C for the rest."""
    return revenue.abc_classes(
        read_table(spark, data_dir, PRODUCTS), _product_totals(spark, data_dir)
    )


def frequent_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with more than five order lines in August 2013."""
    return customers.frequent_customers(
        *read_tables(spark, data_dir, CUSTOMERS, ORDERS, ITEMS)
    )


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's order count, revenue, active period and favourite category."""
    return customers.customer_value(
        *read_tables(spark, data_dir, CUSTOMERS, PRODUCTS, ORDERS, ITEMS)
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers in each monthly acquisition cohort who order again in later months."""
    return customers.cohort_retention(read_table(spark, data_dir, ORDERS))


def households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that are transitively linked by shared e-mail or street addresses."""
    return customers.households(read_table(spark, data_dir, CUSTOMERS))


def frequently_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least three orders, with their lift."""
    return baskets.frequent_product_pairs(read_table(spark, data_dir, ITEMS))


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each product in the co-purchase graph."""
    return baskets.product_centrality(read_table(spark, data_dir, ITEMS))


def category_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of categories bought in the same order."""
    return baskets.category_itemsets(*read_tables(spark, data_dir, PRODUCTS, ITEMS))


def distinct_buyers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a HyperLogLog sketch of buyers per category and month, and return estimated distinct counts."""
    monthly_sketches = sketches.buyer_sketches(
        *read_tables(spark, data_dir, PRODUCTS, ORDERS, ITEMS)
    )
    return sketches.distinct_buyers(
        publish(
            monthly_sketches,
            output_dir or new_temp_path(spark, "sketches"),
            "buyer_sketches",
        )
    )


def order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value per month."""
    return sketches.order_value_quantiles(*read_tables(spark, data_dir, ORDERS, ITEMS))


def heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy hitters: products that account for a large share of all order lines."""
    return sketches.heavy_products(read_table(spark, data_dir, ITEMS))


def fraud_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each order from April 2014 onwards by its likelihood of being flagged as suspected fraud."""
    return predictions.fraud_scores(*read_tables(spark, data_dir, ORDERS, ITEMS))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five segments by recency, order count and revenue (RFM)."""
    return predictions.customer_segments(*read_tables(spark, data_dir, ORDERS, ITEMS))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual units per category for the 28 days starting 3 June 2014."""
    return predictions.demand_forecast(
        *read_tables(spark, data_dir, CATEGORIES, PRODUCTS, ORDERS, ITEMS)
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unpurchased products per customer, based on purchases before April 2014."""
    return recommendations.recommend(
        *read_tables(spark, data_dir, PRODUCTS, ORDERS, ITEMS)
    )


def _daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.daily_totals(*read_tables(spark, data_dir, ORDERS, ITEMS))


def _product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.product_totals(*read_tables(spark, data_dir, ORDERS, ITEMS))
