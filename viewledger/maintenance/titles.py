"""Maintain a type 2 slowly changing dimension (SCD2) of video titles from daily snapshots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewledger.operators.groups import max_row_per_group
from viewledger.operators.sieves import might_be_duplicate
from viewledger.schemas import VIDEO_DAY_KEY
from viewledger.scratch import materialize, materialize_if_large
from viewledger.sources.catalog import append_rows, large_files, read_table
from viewledger.sources.keyed import merge_into


def merge_title_history(videos_df: DataFrame, table: str) -> None:
    """Merge snapshots into the title history in ``table``, extending or closing open versions and inserting new ones.

    Each version has a ``version_no``, ``valid_from``, ``valid_to`` (null while open), a ``snapshots`` count and a
    ``last_seen`` date. Daily titles are also appended to ``<table>_days``. Videos with late-arriving or duplicate
    dates have their versions rebuilt from that table, so the result is independent of batch order.
    """
    daily_titles_df = materialize_if_large(_deduplicate_daily_titles(videos_df))
    daily_table = f"{table}_days"
    with large_files(daily_titles_df, ["inserted_date"]) as rebalance:
        append_rows(daily_titles_df, daily_table, ["inserted_date"], rebalance)
    incoming_df = _to_single_day_versions(daily_titles_df)

    def merge_versions(existing_df: DataFrame) -> DataFrame:
        combined_df = existing_df.unionByName(incoming_df)
        is_new = F.col("version_no").isNull()
        is_late = F.min(F.when(is_new, F.col("valid_from"))) <= F.max(
            F.when(~is_new, F.col("last_seen"))
        )
        late_keys_df = materialize(
            combined_df.groupBy("video_id")
            .agg(is_late.alias("is_late"))
            .where("is_late"),
            "late",
        )
        if late_keys_df.isEmpty():
            return _merge_adjacent_versions(combined_df)
        full_history_df = _deduplicate_daily_titles(
            read_table(videos_df.sparkSession, daily_table).join(
                late_keys_df, "video_id", "left_semi"
            )
        )
        return _merge_adjacent_versions(
            combined_df.join(late_keys_df, "video_id", "left_anti").unionByName(
                _to_single_day_versions(full_history_df)
            )
        )

    merge_into(incoming_df, table, ["video_id"], merge_versions)


def _deduplicate_daily_titles(videos_df: DataFrame) -> DataFrame:
    """Return the latest title for each video and date. Rows known to have a unique key skip the shuffle."""
    order_by = ["landed_at", "title"]
    maybe_duplicate = might_be_duplicate(videos_df, VIDEO_DAY_KEY)
    deduplicated_df = max_row_per_group(
        videos_df.where(maybe_duplicate), VIDEO_DAY_KEY, order_by
    )
    return deduplicated_df.unionByName(
        videos_df.where(~maybe_duplicate).select(*VIDEO_DAY_KEY, *order_by)
    )


def _to_single_day_versions(daily_titles_df: DataFrame) -> DataFrame:
    return daily_titles_df.select(
        "video_id",
        F.lit(None).cast("int").alias("version_no"),
        "title",
        F.col("inserted_date").alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"),
        F.lit(1).cast("bigint").alias("snapshots"),
        F.col("inserted_date").alias("last_seen"),
    )


def _merge_adjacent_versions(versions_df: DataFrame) -> DataFrame:
    """Merge consecutive versions that have the same title."""
    video_window = Window.partitionBy("video_id").orderBy("valid_from")
    is_new_version = (F.row_number().over(video_window) == 1) | ~F.col(
        "title"
    ).eqNullSafe(F.lag("title").over(video_window))
    return (
        versions_df.withColumn(
            "version_no",
            F.sum(is_new_version.cast("int")).over(video_window).cast("int"),
        )
        .groupBy("video_id", "version_no", "title")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.sum("snapshots").alias("snapshots"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("valid_to", F.lead("valid_from").over(video_window))
    )
