"""Analyses, organized into one package per domain.

Most modules contain DataFrame transformations. In each package, `queries` and `extracts` run analyses on a directory
of stored tables, `job` publishes all of the domain's reports, and `sql` defines the DuckDB reference queries that the
tests compare results against.
"""
