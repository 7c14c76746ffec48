"""Streaming jobs that process upload notifications."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.functions.dates import to_iso_date
from viewledger.functions.keys import unescape_key
from viewledger.operators.groups import count_by_group
from viewledger.operators.joins import join_null_safe
from viewledger.plans.refresh import refresh_routed
from viewledger.session import cached
from viewledger.sources import catalog
from viewledger.sources.notifications import route_arrivals
from viewledger.streaming.sinks import (
    build_date_recompute_writer,
    run_available_now,
    build_upsert_writer,
)


def append_deduplicated_uploads(
    notifications: DataFrame, table: str, checkpoint: str
) -> None:
    """Append uploads to ``table``, deduplicated by object key and event time.

    The table serves as the deduplication state: each batch is anti-joined against the stored uploads for its
    event dates. New rows are partitioned by batch id, so a replayed batch only overwrites its own output.
    """
    dedup_keys = ["object_key", "event_time"]
    partition_by = ["event_date", "batch_id"]
    routed = route_arrivals(notifications).where(F.col("object_key").isNotNull())
    uploads = routed.select(
        *dedup_keys, "crawler", F.to_date("event_time").alias("event_date")
    )

    def append_new_uploads(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.distinct()) as deduplicated:
            event_dates = [
                day
                for (day,) in deduplicated.select("event_date")
                .dropna()
                .distinct()
                .collect()
            ]
            is_affected_date = (
                F.col("event_date").isin(event_dates) | F.col("event_date").isNull()
            )
            existing = catalog.read_table(batch_df.sparkSession, table).where(
                is_affected_date & (F.col("batch_id") < batch_id)
            )
            new_uploads = join_null_safe(
                deduplicated, existing.select(*dedup_keys), dedup_keys, "left_anti"
            )
            catalog.replace_partitions(
                new_uploads.withColumn("batch_id", F.lit(batch_id)), table, partition_by
            )

    catalog.declare_table(
        uploads.sparkSession,
        table,
        {**dict(uploads.dtypes), "batch_id": "bigint"},
        partition_by,
    )
    run_available_now(
        notifications.sparkSession,
        {table: uploads.writeStream.foreachBatch(append_new_uploads)},
        checkpoint,
    )


def refresh_catalog(
    notifications: DataFrame, table: str, checkpoint: str, root: str, database: str
) -> None:
    """Refresh the raw tables in ``database`` for the datasets under ``root`` that each batch references.

    ``table`` stores the notification count per ``object_key`` and batch in ``announcements``.
    """
    routed = route_arrivals(notifications).where(F.col("crawler").isNotNull())
    object_keys = routed.select(
        "dataset", unescape_key(F.col("object_key")).alias("object_key")
    )

    def refresh_tables(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            count_by_group(batch_df, batch_df.columns, name="announcements")
        ) as counts:
            refresh_routed(counts, root, database)
            catalog.replace_partitions(
                counts.withColumn("batch_id", F.lit(batch_id)), table, ["batch_id"]
            )

    columns = {
        **dict(object_keys.dtypes),
        "announcements": "bigint",
        "batch_id": "bigint",
    }
    catalog.declare_table(object_keys.sparkSession, table, columns, ["batch_id"])
    run_available_now(
        object_keys.sparkSession,
        {table: object_keys.writeStream.foreachBatch(refresh_tables)},
        checkpoint,
    )


def count_hourly_arrivals(
    notifications: DataFrame, table: str, checkpoint: str, late_minutes: int = 10
) -> None:
    """Maintain record, byte and late-record counts per dataset and event-time hour in ``table``."""
    dataset = F.when(F.col("crawler").isNotNull(), F.col("dataset")).otherwise("other")
    is_late = F.col("received_at") > F.col("event_time") + F.make_dt_interval(
        mins=F.lit(late_minutes)
    )
    hour_start = F.timestamp_add(
        "HOUR", F.hour("event_time"), F.to_date("event_time").cast("timestamp_ntz")
    )
    hourly_counts = (
        route_arrivals(notifications)
        .where(F.col("event_time").isNotNull())
        .groupBy(dataset.alias("dataset"), hour_start.alias("hour_start"))
        .agg(
            F.count("*").alias("records"),
            F.sum(F.coalesce("size", F.lit(0))).alias("total_bytes"),
            F.count_if(is_late).alias("late_records"),
        )
    )
    run_available_now(
        notifications.sparkSession,
        {table: build_upsert_writer(hourly_counts, table, ["dataset", "hour_start"])},
        checkpoint,
    )


def sessionize_arrivals(
    notifications: DataFrame, table: str, checkpoint: str, gap_minutes: int = 10
) -> None:
    """Maintain notification sessions per dataset and run date in ``table``.

    A gap longer than ``gap_minutes`` starts a new session. An out-of-order record can merge two existing
    sessions, so sessions are recomputed for every run date in a batch.
    """
    partition_date = F.regexp_extract(
        unescape_key(F.col("object_key")), r"/inserted_date=([^/]*)/[^/]*\z", 1
    )
    session_columns = {
        "burst_start": F.col("received_at"),
        "burst_end": F.col("received_at"),
        "records": F.lit(1).cast("long"),
    }
    single_record_sessions = (
        route_arrivals(notifications)
        .withColumns({"inserted_date": to_iso_date(partition_date), **session_columns})
        .where(F.col("crawler").isNotNull() & F.col("inserted_date").isNotNull())
        .select("dataset", "inserted_date", *session_columns)
    )

    def merge_sessions(sessions: DataFrame) -> DataFrame:
        duration_seconds = (
            (F.col("burst_end") - F.col("burst_start"))
            .cast("interval second")
            .cast("decimal(18,6)")
        )
        gap_duration = F.make_interval(mins=F.lit(gap_minutes), secs=duration_seconds)
        merged = sessions.groupBy(
            "dataset", "inserted_date", F.session_window("burst_start", gap_duration)
        ).agg(
            F.min("burst_start").alias("burst_start"),
            F.max("burst_end").alias("burst_end"),
            F.sum("records").alias("records"),
        )
        return merged.drop("session_window")

    run_available_now(
        notifications.sparkSession,
        {
            table: build_date_recompute_writer(
                single_record_sessions, table, merge_sessions, merge_sessions
            )
        },
        checkpoint,
    )
