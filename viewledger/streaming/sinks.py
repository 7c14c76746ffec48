"""Exactly-once table sinks, and a runner that executes them with the ``availableNow`` trigger."""

from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from viewledger.operators.snapshots import collect_snapshot_dates
from viewledger.scratch import fits_broadcast
from viewledger.session import (
    many_folder_settings,
    session_settings,
    filter_unset_settings,
)
from viewledger.sources import catalog, keyed

STREAM_SETTINGS = {
    # Keyed state grows with the number of videos and uploads, so it is stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Merge session windows locally first, so a hot key shuffles intervals instead of individual records.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
_BATCH_SETTINGS = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")


def run_available_now(
    spark: SparkSession, writers: dict[str, DataStreamWriter], checkpoint: str
) -> None:
    """Run one writer per target table until it has processed all available data.

    Each writer checkpoints to a subfolder of ``checkpoint`` named after its table. The number of state
    partitions is fixed by the first run and defaults to the number of cores unless the session sets it.
    """
    shuffle_defaults = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    settings = {
        **filter_unset_settings(spark, {**STREAM_SETTINGS, **shuffle_defaults}),
        **many_folder_settings(spark),
    }
    with session_settings(spark, settings), ExitStack() as stack:
        queries = []
        for table, writer in writers.items():
            checkpoint_location = f"{checkpoint}/{table.rpartition('.')[2]}"
            queries.append(
                writer.option("checkpointLocation", checkpoint_location)
                .trigger(availableNow=True)
                .start()
            )
            stack.callback(queries[-1].stop)
        for query in queries:
            query.awaitTermination()
    for table in filter(spark.catalog.tableExists, writers):
        spark.catalog.refreshTable(table)


def build_append_writer(
    stream: DataFrame, table: str, partition_by: Sequence[str] = ()
) -> DataStreamWriter:
    """Build a writer that appends to a Parquet table.

    Readers only see files listed in the sink's commit log, so batch jobs must not write to the table.
    """
    spark = stream.sparkSession
    catalog.declare_table(spark, table, dict(stream.dtypes), partition_by)
    location = catalog.get_table_location(spark, table)
    return (
        stream.writeStream.format("parquet")
        .partitionBy(*partition_by)
        .option("path", location)
    )


def build_upsert_writer(
    aggregate: DataFrame, table: str, keys: Sequence[str]
) -> DataStreamWriter:
    """Build a writer that syncs a table with a streaming aggregate by upserting each batch's updated groups."""
    keyed.ensure_table(aggregate.sparkSession, table, dict(aggregate.dtypes))
    writer = aggregate.writeStream.outputMode("update")
    return writer.foreachBatch(lambda batch_df, _: keyed.upsert(batch_df, table, keys))


def build_date_recompute_writer(
    stream: DataFrame,
    table: str,
    transform: Callable[[DataFrame], DataFrame],
    pre_aggregate: Callable[[DataFrame], DataFrame] | None = None,
) -> DataStreamWriter:
    """Build a writer that syncs a table with the result of applying ``transform`` to all rows received so far.

    ``transform`` must treat each run date independently. Each batch is staged in ``<table>_arrivals``,
    partitioned by run date and batch id, after the optional ``pre_aggregate`` reduces it to fewer rows with the
    same schema. The affected dates are then recomputed. Work is limited to those dates, however old they are,
    and a replayed batch only overwrites its own output.
    """
    arrivals_table = f"{table}_arrivals"
    partition_by = ["inserted_date"]
    empty_df = stream.sparkSession.createDataFrame([], stream.schema).limit(0)
    catalog.declare_table(
        stream.sparkSession, table, dict(transform(empty_df).dtypes), partition_by
    )
    # Capture these before the streaming overrides apply: one partition per core suits state, but not full-date recomputes.
    shuffle_settings = {
        key: stream.sparkSession.conf.get(key) for key in _BATCH_SETTINGS
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        staged = (pre_aggregate(batch_df) if pre_aggregate else batch_df).withColumn(
            "batch_id", F.lit(batch_id).cast("bigint")
        )
        catalog.replace_partitions(
            staged,
            arrivals_table,
            [*partition_by, "batch_id"],
            rebalance=bool(pre_aggregate),
        )

        arrivals = catalog.read_table(batch_df.sparkSession, arrivals_table)
        is_affected_date = F.col("inserted_date").isin(
            collect_snapshot_dates(arrivals.where(F.col("batch_id") == batch_id))
        )
        affected_rows = arrivals.where(is_affected_date).drop("batch_id")
        with session_settings(
            batch_df.sparkSession,
            {} if fits_broadcast(affected_rows) else shuffle_settings,
        ):
            rebalance = catalog.should_rebalance(affected_rows, partition_by)
            catalog.replace_partitions(
                transform(affected_rows),
                table,
                partition_by,
                is_affected_date,
                rebalance,
            )

    return stream.writeStream.foreachBatch(process_batch)
