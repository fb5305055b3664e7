"""Spark session setup, tuned for the warehouse. The settings do not affect results."""

from collections.abc import Callable, Collection, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Exports compress 10x as Parquet. Without this, large tables look small enough to broadcast.
    "spark.sql.sources.fileCompressionFactor": "10",
    # A refresh generates more classes than the default codegen cache holds, forcing recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit `master` when running with spark-submit."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_in_parallel(
    spark: SparkSession, func: Callable, names: Collection[str]
) -> dict:
    """Call `func` for each name concurrently, so that small Spark jobs share the cluster."""
    with ThreadPoolExecutor(max(len(names), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(func), name)
            for name in names
        }
    return {name: future.result() for name, future in futures.items()}
