"""The command line: run a whole job, run one query, or list the queries."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyfold.plans import profiling
from tallyfold.plans.dining import extracts as dining_extracts
from tallyfold.plans.dining import job as dining_job
from tallyfold.plans.dining import queries as dining_queries
from tallyfold.plans.league import delivery as league_delivery
from tallyfold.plans.league import extracts as league_extracts
from tallyfold.plans.league import job as league_job
from tallyfold.plans.league import queries as league_queries
from tallyfold.plans.retail import delivery as retail_delivery
from tallyfold.plans.retail import extracts as retail_extracts
from tallyfold.plans.retail import job as retail_job
from tallyfold.plans.retail import queries as retail_queries
from tallyfold.plans.stock import delivery as stock_delivery
from tallyfold.plans.stock import extracts as stock_extracts
from tallyfold.plans.stock import job as stock_job
from tallyfold.plans.stock import queries as stock_queries
from tallyfold.session import build_session
from tallyfold.sources import csv_files
from tallyfold.sources.schemas import DINING_TABLES, MATCHES, QUOTES, RETAIL_TABLES
from tallyfold.sources.storage import new_temp_path, publish, write_once
from tallyfold.sources.tables import read_tables, table_path
from tallyfold.streaming import queries as stream_queries

_JOBS_BY_DOMAIN = {
    "retail": (retail_job, RETAIL_TABLES),
    "dining": (dining_job, DINING_TABLES),
    "league": (league_job, [MATCHES]),
    "stock": (stock_job, [QUOTES]),
}
_INCREMENTAL_JOBS = {
    "retail": retail_delivery,
    "league": league_delivery,
    "stock": stock_delivery,
}
_FILE_READERS = {
    "league": csv_files.read_match_files,
    "stock": csv_files.read_quote_files,
}
_QUERY_MODULES = {
    "retail": (retail_queries, retail_extracts),
    "dining": (dining_queries, dining_extracts),
    "league": (league_queries, league_extracts),
    "stock": (stock_queries, stock_extracts),
    "stream": (stream_queries,),
    "all": (profiling,),
}


def get_query_registry() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by `<group>.<function>`. Each takes (spark, data_dir)."""
    return {
        f"{group}.{name}": query_fn
        for group, modules in _QUERY_MODULES.items()
        for module in modules
        for name, query_fn in vars(module).items()
        if inspect.isfunction(query_fn)
        and query_fn.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tallyfold", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master; by default the one given to spark-submit"
    )
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser(
        "list", help="list the queries and what they answer"
    ).set_defaults(run=_list_queries)

    job_parser = subparsers.add_parser("job", help="publish all reports of one domain")
    job_parser.add_argument("domain", choices=_JOBS_BY_DOMAIN)
    job_parser.add_argument(
        "input", help="a folder of Parquet tables, or of CSV files with --csv"
    )
    job_parser.add_argument("output", help="the folder to publish the reports in")
    job_parser.add_argument(
        "--csv", action="store_true", help="read CSV files instead of Parquet tables"
    )
    job_parser.add_argument(
        "--landed",
        help="first merge in the delivered files of this folder, which has a folder per feed",
    )
    job_parser.add_argument("--report", help="publish only the report of this name")
    job_parser.set_defaults(run=_run_job)

    query_parser = subparsers.add_parser(
        "query", help="show or publish the result of one query"
    )
    query_parser.add_argument(
        "name", choices=get_query_registry(), metavar="name", help="a name from `list`"
    )
    query_parser.add_argument(
        "input", help="a folder of Parquet tables, or of CSV files with --csv"
    )
    query_parser.add_argument(
        "output",
        nargs="?",
        help="the folder for the result, side tables and a stream's state",
    )
    query_parser.add_argument(
        "--csv", action="store_true", help="read CSV files instead of Parquet tables"
    )
    query_parser.set_defaults(run=_run_query)

    options = parser.parse_args(argv)
    options.run(options)


def _list_queries(options: argparse.Namespace) -> None:
    for name, query_fn in get_query_registry().items():
        print(f"{name:36}{inspect.getdoc(query_fn).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    job, tables = _JOBS_BY_DOMAIN[options.domain]
    if options.landed:
        if options.domain not in _INCREMENTAL_JOBS:
            raise SystemExit(f"--landed is for {', '.join(_INCREMENTAL_JOBS)}")
        existing_dfs = read_tables(
            spark, _prepare_data_dir(spark, options.domain, options), *tables
        )
        landing_lines = csv_files.read_landing(spark, options.landed)
        reports = _INCREMENTAL_JOBS[options.domain].run(
            *existing_dfs, landing_lines, options.output, options.report
        )
    elif options.csv:
        reports = job.run_on_files(spark, options.input, options.output, options.report)
    else:
        reports = job.run(
            *read_tables(spark, options.input, *tables), options.output, options.report
        )
    if options.report not in (None, *reports):
        raise SystemExit(
            f"there is no report {options.report}; choose from {', '.join(reports)}"
        )
    for name in [options.report] if options.report else reports:
        print(f"published {options.output}/{name}")


def _run_query(options: argparse.Namespace) -> None:
    query_fn = get_query_registry()[options.name]
    output_dir = options.output and f"{options.output}/{options.name}"
    dir_kwargs = {
        name: output_dir
        for name in ("output_dir", "state_dir")
        if name in inspect.signature(query_fn).parameters
    }
    spark = build_session(options.master)
    result = query_fn(
        spark,
        _prepare_data_dir(spark, options.name.partition(".")[0], options),
        **dir_kwargs,
    )
    if output_dir:
        publish(result, output_dir, "result")
        print(f"published {output_dir}/result")
    else:
        result.show(truncate=60)


def _prepare_data_dir(
    spark: SparkSession, domain: str, options: argparse.Namespace
) -> str:
    """Return the Parquet input directory. With --csv, convert the available exports into a temporary one."""
    if not options.csv:
        return options.input
    if domain not in _JOBS_BY_DOMAIN:
        raise SystemExit(f"--csv is for {', '.join(_JOBS_BY_DOMAIN)}")
    staging_dir = new_temp_path(spark, "typed")
    for table in _JOBS_BY_DOMAIN[domain][1]:
        if domain in _FILE_READERS:
            write_once(
                _FILE_READERS[domain](spark, options.input),
                table_path(staging_dir, table),
            )
        elif path := csv_files.find_export_path(spark, options.input, table):
            write_once(
                csv_files.read_with_schema(spark, path, table.schema),
                table_path(staging_dir, table),
            )
    return staging_dir
