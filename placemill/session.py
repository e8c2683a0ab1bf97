"""Spark session setup, tuned for rows containing full HTML pages and for skewed crawl data."""

import sys
from collections.abc import Mapping

from pyspark import cloudpickle
from pyspark.sql import SparkSession

RECOMMENDED_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A row can hold a 1 MB page, so use smaller batch sizes than the defaults.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2048",
    # Pages compress well and cost far more to parse than to read, so small splits are worthwhile.
    "spark.sql.files.openCostInBytes": "256k",
    # Iterative jobs generate more distinct classes than fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Call-site capture costs a dozen JVM calls per column operator while a plan is being built.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "placemill", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, applying `overrides` on top of the recommended config."""
    config = {**RECOMMENDED_CONFIG, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module by value so that executors don't need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
