"""End-to-end restaurant job that builds eleven reports from the sales, menu and members tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.plans.dining import habits, loyalty
from tallyfold.plans.dining.model import (
    build_customer_histories,
    dish_counts,
    join_dates,
    milestone_sales,
    parse_sales_dates,
)
from tallyfold.sources.csv_files import read_exports
from tallyfold.sources.schemas import DINING_TABLES
from tallyfold.sources.storage import materialize, publish, publish_all
from tallyfold.sources.tables import LiteralRows, from_rows


def run(
    sales: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    output_dir: str,
    only: str | None = None,
) -> dict[str, DataFrame]:
    """Publish all reports, or the one named by `only`, under `output_dir` and return them by name.

    Dates are parsed and members deduplicated once, then published as `sales` and `members`. The two are joined once by
    `build_customer_histories`, and all reports derive from the result. The three single-visit reports read only
    `milestone_sales`, and the four that need no dates share `dish_counts`.
    """
    histories_df = materialize(
        build_customer_histories(
            sales, menu, publish(join_dates(members), output_dir, "members")
        )
    )
    publish(parse_sales_dates(histories_df), output_dir, "sales")
    milestones_df = materialize(milestone_sales(histories_df))
    counts_df = materialize(
        dish_counts(histories_df)
        .repartition("customer_id")
        .sortWithinPartitions(F.hash("customer_id"))
    )
    return publish_all(
        {
            "customer_spend": habits.customer_spend(counts_df, menu),
            "visit_days": habits.visit_days(histories_df),
            "first_items": habits.first_items(milestones_df, menu),
            "top_item": habits.top_item(counts_df, menu),
            "favourite_items": habits.favourite_items(counts_df, menu),
            "first_after_joining": loyalty.first_after_joining(
                milestones_df, menu, members=None
            ),
            "last_before_joining": loyalty.last_before_joining(
                milestones_df, menu, members=None
            ),
            "totals_before_joining": loyalty.totals_before_joining(
                histories_df, menu, members=None
            ),
            "loyalty_points": loyalty.loyalty_points(counts_df, menu),
            "member_flag": loyalty.member_flag(histories_df, menu, members=None),
            "member_ranking": loyalty.member_ranking(histories_df, menu, members=None),
        },
        output_dir,
        only,
    )


def run_on_rows(
    spark: SparkSession,
    sales: LiteralRows,
    menu: LiteralRows,
    members: LiteralRows,
    output_dir: str,
) -> dict[str, DataFrame]:
    """Run the job on in-memory rows."""
    input_dfs = (
        from_rows(spark, rows, table.schema)
        for rows, table in zip((sales, menu, members), DINING_TABLES)
    )
    return run(*input_dfs, output_dir)


def run_on_files(
    spark: SparkSession, folder: str, output_dir: str, only: str | None = None
) -> dict[str, DataFrame]:
    """Run the job on the three headerless CSV exports in `folder`."""
    return run(*read_exports(spark, folder, *DINING_TABLES), output_dir, only)
