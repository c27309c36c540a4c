"""Spark session configuration for the CLI, and parallelism helpers."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 12


def session_builder(
    app_name: str = "riskloom", web_ui: bool = False
) -> SparkSession.Builder:
    """Return a builder configured for these jobs. The deployment sets the master and resources."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", web_ui)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", True)
        # Let streams share Python workers and compiled code with the rest of the application.
        .config("spark.sql.artifact.isolation.enabled", False)
        .config("spark.sql.codegen.cache.maxEntries", 1_000)
    )


def has_too_few_partitions(df: DataFrame) -> bool:
    """Return whether the partition count is at most half the default parallelism."""
    return (
        2 * df.rdd.getNumPartitions() <= df.sparkSession.sparkContext.defaultParallelism
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before costly per-row work; skip large scans."""
    if not has_too_few_partitions(df):
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
