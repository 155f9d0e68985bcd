"""Run data quality checks on the retail export and build a denormalised sales fact table."""

from __future__ import annotations

import datetime as dt
import operator
from collections.abc import Mapping
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.calendar import month_start
from tallyfold.functions.parsing import parse_date_prefix
from tallyfold.operators.joins import (
    repartition_by_key,
    is_broadcastable,
    lookup,
    profile_keys,
)
from tallyfold.plans.retail.model import (
    select_order_lines,
    select_orders,
    with_department,
)
from tallyfold.sources.storage import (
    materialize,
    publish,
    publish_partitions,
    read_published,
    scratch_tables,
)

_FACT, _MONTH = "sales_fact", "order_month"


class _ForeignKeyCheck(NamedTuple):
    """Check that each value of `column` exists in `known_ids`, a single-column table of unique ids.

    The last of several checks may be `screened`: run on the key columns first, which helps when rows are much wider.
    """

    column: str
    known_ids: DataFrame
    screened: bool = False


def sales_fact(
    departments: DataFrame,
    categories: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    orders: DataFrame,
    items: DataFrame,
) -> DataFrame:
    """Return distinct order lines enriched with order, customer, product, category and department attributes.

    Customers are joined to the orders first, so only two joins shuffle the lines. Orders and lines are each
    deduplicated in the first join that shuffles them.

    The result is clustered by order month. Category and department names are added after that last shuffle if their
    tables can be broadcast; otherwise they are joined to the product catalogue first.
    """
    catalogue = products.select(
        "product_id", "product_name", F.col("product_category_id").alias("category_id")
    )
    can_broadcast_dims = is_broadcastable(categories) and is_broadcastable(departments)
    if not can_broadcast_dims:
        catalogue = with_department(catalogue, departments, categories, "left")
    states = customers.select("customer_id", "customer_state")
    needs_shuffle = not is_broadcastable(states)
    enriched_orders = lookup(
        select_orders(orders),
        states,
        "customer_id",
        "left",
        spread_by="order_id",
        merge_copies=needs_shuffle,
    )
    enriched_orders = (
        enriched_orders.drop("copies")
        if needs_shuffle
        else repartition_by_key(enriched_orders, "order_id", like=orders).distinct()
    )
    lines = select_order_lines(items).drop("unit_price")
    lines = lookup(
        lines,
        enriched_orders,
        "order_id",
        "left",
        spread_by="order_item_id",
        merge_copies=True,
    ).drop("copies")
    lines = lookup(
        lines,
        catalogue,
        "product_id",
        "left",
        key_source=select_order_lines(items),
        spread_by="order_item_id",
    )
    lines = _with_month(lines).hint("rebalance", _MONTH)
    if can_broadcast_dims:
        lines = with_department(lines, departments, categories, "left")
    return lines.select(
        "order_item_id",
        "order_id",
        "order_day",
        "order_status",
        "customer_id",
        "customer_state",
        "product_id",
        "product_name",
        "category_id",
        "category_name",
        "department_name",
        "quantity",
        "subtotal",
    )


def publish_sales_fact(
    fact: DataFrame, output_dir: str, clustered: bool = False
) -> DataFrame:
    """Publish `sales_fact` partitioned by `order_month` and return the full table.

    Partitions present in `fact` are overwritten atomically and the others are retained. Undated lines get their own
    partition. If a line changes month, e.g. because its order arrived late, its old partition is rewritten without it
    in the same commit, so a line never appears in two partitions.

    Set `clustered` if `fact` comes straight from `sales_fact`, so that it is not shuffled by month a second time.
    """
    spark = fact.sparkSession
    rows = _with_month(fact)
    try:
        existing = read_published(spark, output_dir, _FACT, rows.schema)
    except FileNotFoundError:
        return publish_partitions(
            rows, output_dir, _FACT, _MONTH, clustered=clustered
        ).drop(_MONTH)

    with scratch_tables(spark) as write_scratch:
        rows = write_scratch(rows)
        other_partitions = existing.filter(~_in_months(_collect_months(rows)))
        stale_months = _collect_months(
            other_partitions.join(rows, "order_item_id", "left_semi")
        )
        retained = other_partitions.filter(_in_months(stale_months)).join(
            rows, "order_item_id", "left_anti"
        )
        rows = rows.unionByName(
            retained.hint("rebalance", _MONTH) if clustered else retained
        )
        return publish_partitions(
            rows, output_dir, _FACT, _MONTH, emptied=stale_months, clustered=clustered
        ).drop(_MONTH)


def audit(
    departments: DataFrame,
    categories: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Count the rows that the revenue reports would drop, double-count or misprice, returning one row per check.

    Failures are published as `failing_rows` with `check_name`, the `record` as JSON and its number of failing `rows`.
    Full order lines are shuffled once, by order id; only those that may fail a check reach later stages.
    """
    is_subtotal_valid = F.col("order_item_subtotal") == F.col(
        "order_item_quantity"
    ) * F.col("order_item_product_price")
    copies = F.col("copies")
    suites = [
        (
            orders,
            {
                "order_repeated": copies - 1,
                "order_bad_date": F.when(
                    parse_date_prefix(F.col("order_date")).isNull(), copies
                ),
                "order_without_customer": _ForeignKeyCheck(
                    "order_customer_id", customers.select("customer_id")
                ),
                "order_without_lines": _ForeignKeyCheck(
                    "order_id", items.select("order_item_order_id").distinct()
                ),
            },
        ),
        (
            items,
            {
                "line_repeated": copies - 1,
                "line_bad_subtotal": F.when(
                    ~is_subtotal_valid.eqNullSafe(True), copies
                ),
                "line_without_order": _ForeignKeyCheck(
                    "order_item_order_id", orders.select("order_id").distinct()
                ),
                "line_without_product": _ForeignKeyCheck(
                    "order_item_product_id",
                    products.select("product_id"),
                    screened=True,
                ),
            },
        ),
        (
            products,
            {
                "product_without_category": _ForeignKeyCheck(
                    "product_category_id", categories.select("category_id")
                )
            },
        ),
        (
            categories,
            {
                "category_without_department": _ForeignKeyCheck(
                    "category_department_id", departments.select("department_id")
                )
            },
        ),
    ]
    check_names = orders.sparkSession.tvf.explode(
        F.lit([name for _, checks in suites for name in checks])
    ).toDF("check_name")
    with scratch_tables(orders.sparkSession) as write_scratch:
        check_results = write_scratch(
            reduce(DataFrame.union, (_count_check_failures(*suite) for suite in suites))
        )
        publish(
            check_results.filter(F.col("rows") > 0).drop("checked"),
            output_dir,
            "failing_rows",
        )
        totals = check_results.groupBy("check_name").agg(
            F.sum("checked"), F.sum("rows")
        )
        totals = totals.toDF("check_name", "rows_checked", "rows_failed")
        return materialize(check_names.join(totals, "check_name", "left").fillna(0))


def _count_check_failures(
    df: DataFrame, checks: Mapping[str, Column | _ForeignKeyCheck]
) -> DataFrame:
    """Return (check_name, record, rows, checked) per failing record, grouping passing records under a null record.

    Each check is a `_ForeignKeyCheck` or a column expression giving the number of failing copies of a record.
    """
    fk_checks = {
        name: check
        for name, check in checks.items()
        if isinstance(check, _ForeignKeyCheck)
    }
    failure_counts = dict(checks) | {
        name: F.when(F.col(name).isNull(), F.col("copies")) for name in fk_checks
    }
    records = _join_references(df, fk_checks, failure_counts)
    results = (
        F.struct(F.lit(name).alias("check_name"), count.alias("rows"))
        for name, count in failure_counts.items()
    )
    record_json = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
    return (
        records.select("*", F.inline(F.array(*results)))
        .groupBy("check_name", F.when(F.col("rows") > 0, record_json).alias("record"))
        .agg(F.sum("rows").alias("rows"), F.sum("checked").alias("checked"))
    )


def _join_references(
    df: DataFrame,
    fk_checks: Mapping[str, _ForeignKeyCheck],
    failure_counts: Mapping[str, Column],
) -> DataFrame:
    """Return distinct records with `copies` and `checked` row counts and a match flag per foreign key check.

    The first column of `df` must be its id. Records are deduplicated in the first join.
    """
    references = {
        name: check.known_ids.toDF(check.column).withColumn(name, F.lit(True))
        for name, check in fk_checks.items()
    }
    first_check, *other_checks = fk_checks
    id_column = df.columns[0]
    join_key = fk_checks[first_check].column
    shuffle_checks = [
        name for name in fk_checks if not is_broadcastable(references[name])
    ]
    profile = (
        profile_keys(
            df, *sorted({id_column, *(check.column for check in fk_checks.values())})
        )
        if shuffle_checks
        else None
    )
    # Salting by id cannot split a hot key that consists of duplicates of one row.
    join = partial(
        lookup,
        key_source=profile,
        spread_by=None if profile and profile.hot[id_column] else id_column,
    )

    key_flags = references[first_check]
    screened_check = (
        other_checks[-1]
        if other_checks
        and fk_checks[other_checks[-1]].screened
        and other_checks[-1] in shuffle_checks
        else None
    )
    if screened_check:
        fk_column = fk_checks[screened_check].column
        unmatched_keys = (
            join(df, references[screened_check], fk_column, "left_anti")
            .select(join_key, fk_column)
            .distinct()
        )
        suspect_keys = repartition_by_key(
            unmatched_keys.select(join_key), join_key, like=profile
        ).distinct()
        key_flags = key_flags.join(
            suspect_keys.withColumn("suspect", F.lit(True)), join_key, "full"
        )

    records = join(df, key_flags, join_key, "left", merge_copies=True).withColumn(
        "checked", F.col("copies")
    )
    for name in other_checks:
        if name == screened_check:
            # A null join key never matches a suspect key, but its record is retained because it fails the first check.
            failures = (
                count > 0
                for check_name, count in failure_counts.items()
                if check_name != name
            )
            records = _collapse_passing_records(
                records, kept=reduce(operator.or_, failures, F.col("suspect"))
            )
        records = join(records, references[name], fk_checks[name].column, "left")
    return records


def _collapse_passing_records(records: DataFrame, kept: Column) -> DataFrame:
    """Retain records matching `kept`; collapse the rest into one null row that adds to `checked` and fails no check."""
    masked_columns = (
        F.when(kept, F.col(name)).alias(name)
        for name in records.columns
        if name != "checked"
    )
    return records.groupBy(*masked_columns).agg(F.sum("checked").alias("checked"))


def _with_month(rows: DataFrame) -> DataFrame:
    return rows.withColumn(_MONTH, month_start(F.col("order_day")))


def _collect_months(rows: DataFrame) -> list[dt.date | None]:
    """Collect the distinct order months to the driver, which is safe because their cardinality is low."""
    return [month for (month,) in rows.select(_MONTH).distinct().collect()]


def _in_months(months: list[dt.date | None]) -> Column:
    month_col = F.col(_MONTH)
    return F.when(month_col.isNull(), None in months).otherwise(
        month_col.isin([month for month in months if month])
    )
