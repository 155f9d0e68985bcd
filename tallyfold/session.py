"""SparkSession setup for the CLI and tests. The library itself works with any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The application uses a single set of classes, and per-session class loaders slow down every codegen stage.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session unchanged, or create one. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("tallyfold").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (
        SparkSession.getActiveSession()
        or (builder.master(master) if master else builder).getOrCreate()
    )
