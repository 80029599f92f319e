"""Spark session setup for the CLI. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.app.name": "subtrail",
    "spark.ui.enabled": "false",
    # With thousands of partitions, Spark records only average shuffle block sizes by default,
    # which would hide skew from adaptive query execution (AQE).
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Capturing the Python call site of every expression takes longer than building the plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session, overriding the cluster config with ``DEFAULTS`` and ``settings``."""
    return SparkSession.builder.config(
        map=DEFAULTS | dict(settings or {})
    ).getOrCreate()
