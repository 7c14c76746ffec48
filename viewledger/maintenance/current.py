"""Maintain the table of each video's current title and counters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.operators.groups import max_row_per_group
from viewledger.schemas import VIDEO_COUNTERS
from viewledger.scratch import small_scan_settings
from viewledger.sources.keyed import merge_into

_ATTRIBUTE_COLUMNS = ("playlist_id", "title", "published_date")
_RECENCY_COLUMNS = ("inserted_date", "landed_at")


def upsert_current_videos(batch_df: DataFrame, table: str) -> None:
    """Upsert snapshot rows into ``table``, keeping the latest row for each video.

    A late-arriving row never overwrites a newer one, but may move ``first_seen`` earlier. The upsert is
    idempotent, and the result does not depend on how rows are batched.
    """
    first_seen = F.col("inserted_date").alias("first_seen")
    updates_df = batch_df.select(
        "video_id", *_ATTRIBUTE_COLUMNS, *VIDEO_COUNTERS, *_RECENCY_COLUMNS, first_seen
    )
    with small_scan_settings(batch_df.sparkSession):
        merge_into(
            updates_df,
            table,
            ["video_id"],
            lambda target_df: _get_latest_per_video(target_df.unionByName(updates_df)),
        )


def _get_latest_per_video(df: DataFrame) -> DataFrame:
    first_seen = F.min("first_seen").alias("first_seen")
    return max_row_per_group(
        df,
        ["video_id"],
        [*_RECENCY_COLUMNS, *VIDEO_COUNTERS, *_ATTRIBUTE_COLUMNS],
        first_seen,
    )
