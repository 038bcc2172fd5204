"""Recommended SparkSession settings for tabknn jobs. The library itself works with any session."""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # A search generates more classes than the default cache size of 100, and recompiled classes lose their JIT warm-up.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Let Spark delete a checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session_builder(name: str = "tabknn") -> SparkSession.Builder:
    """A builder that leaves the master, the resources and ``spark.checkpoint.dir`` to ``spark-submit``."""
    return SparkSession.builder.appName(name).config(map=RECOMMENDED_SETTINGS)
