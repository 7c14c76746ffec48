"""Spark session setup and helpers for running actions in a session."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

RECOMMENDED_SETTINGS = {
    # Optimize skewed joins even at the cost of an extra shuffle: one playlist can dominate a table.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Snapshots are repetitive and compress very well, so even a small file is worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
}


def build_session(
    app_name: str = "viewledger", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with ``settings``, plus any recommended settings that the cluster leaves unset."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=dict(settings or {}))
        .getOrCreate()
    )
    for key, value in filter_unset_settings(
        spark, {**RECOMMENDED_SETTINGS, **_listing_settings(spark)}
    ).items():
        spark.conf.set(key, value)
    return spark


def filter_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``settings`` that are not already set in the session."""
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


def many_folder_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for many small directories. Each adds write overhead, so even small writes use all cores."""
    coalesce_settings = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    return filter_unset_settings(
        spark, {**coalesce_settings, **_listing_settings(spark)}
    )


def small_file_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for reading many small files. Each task reads hundreds, so data locality does not help."""
    scan_settings = {
        "spark.sql.sources.ignoreDataLocality": "true",
        "spark.sql.files.openCostInBytes": "256k",
    }
    return filter_unset_settings(spark, {**scan_settings, **_listing_settings(spark)})


def tiny_file_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for one scan of kilobyte-sized files. Each task reads thousands, provided all cores stay busy."""
    # By default the CSV parser allocates a 2 MB buffer for every file it opens.
    overrides = {
        "spark.sql.files.openCostInBytes": "8k",
        "spark.sql.csv.parser.inputBufferSize": str(1 << 16),
    }
    return {**small_file_settings(spark), **overrides}


def _listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for one listing task per core. Spark's default, one per directory, is mostly task overhead."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the context. Lost cache blocks are recomputed from lineage."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run ``action`` on all items concurrently, so that short, independent Spark jobs fully utilize the cluster."""
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        # Wrapping per item gives every thread its own copy of the caller's job group and other local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
