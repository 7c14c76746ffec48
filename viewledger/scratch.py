"""Size estimation and materialization of intermediate results on shared storage, where they survive executor loss.

Scratch files are never deleted, because a returned DataFrame may still read them. Use a storage lifecycle policy.
"""

import tempfile
import uuid
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from viewledger.session import session_settings

# Without compression, file size approximates the in-memory size of the rows.
UNCOMPRESSED_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
}

_SCAN_BYTES = 8 << 20
_FILES_PER_SCAN = 64


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh path below the shared folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="viewledger-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str, **parquet_options: str) -> DataFrame:
    """Truncate the lineage of ``rows`` by writing them to scratch storage and reading them back."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    rows.write.options(**parquet_options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark's size estimate for ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    estimated_bytes = int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return estimated_bytes <= _get_broadcast_threshold(rows.sparkSession)


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize a reused result to avoid recomputation, unless it is small enough to broadcast."""
    return rows if fits_broadcast(rows) else materialize(rows, "reused")


def small_scan_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap input partition size for aggregating snapshots by video. Run any threads inside this context.

    Spark sizes tasks by bytes on disk, but snapshots are so repetitive that they are about 30 times larger
    in memory. Tasks that sort or hash their entire input therefore need much smaller partitions than usual.
    """
    if (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        <= _SCAN_BYTES
    ):
        return session_settings(spark, {})
    sizes = {
        "maxPartitionBytes": _SCAN_BYTES,
        "openCostInBytes": _SCAN_BYTES // _FILES_PER_SCAN,
    }
    return session_settings(
        spark, {f"spark.sql.files.{name}": str(size) for name, size in sizes.items()}
    )


def materialize_aggregate(aggregate: DataFrame) -> DataFrame:
    """Apply :func:`materialize_if_large` to a high-cardinality aggregate under :func:`small_scan_settings`."""
    with small_scan_settings(aggregate.sparkSession):
        return materialize_if_large(aggregate)


def with_size_stats(summary: DataFrame) -> DataFrame:
    """Materialize a summary so Spark has accurate size statistics when joining it back to its source table.

    Spark estimates an aggregate's size from its input, so it would shuffle a large table to join even a few rows.
    Once materialized, the summary is broadcast if it is under the session's threshold, and shuffled
    otherwise. It stays lazy if broadcasting is disabled or the estimate is already within the threshold.
    """
    if _get_broadcast_threshold(summary.sparkSession) < 0 or fits_broadcast(summary):
        return summary
    return materialize(summary, "summary", **UNCOMPRESSED_PARQUET_OPTIONS)


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
