"""Video title analytics: hashtag performance, the effect of title changes, and duplicate uploads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.analytics.growth import calendar_day_window
from viewledger.functions.text import fold_case, hashtags
from viewledger.operators.groups import max_row_per_group
from viewledger.operators.joins import join_skewed
from viewledger.operators.snapshots import get_latest_snapshot
from viewledger.schemas import PLAYLIST_VIDEO_KEY, VIDEO_DAY_KEY
from viewledger.scratch import materialize_aggregate, with_size_stats


def hashtag_performance(videos: DataFrame) -> DataFrame:
    """Aggregate video counts, playlist counts and views by hashtag for the latest snapshot."""
    latest = max_row_per_group(
        get_latest_snapshot(videos), ["video_id"], ["views", "title", "playlist_id"]
    )
    return (
        latest.select(
            "playlist_id", "views", F.explode(hashtags(F.col("title"))).alias("hashtag")
        )
        .groupBy("hashtag")
        .agg(
            F.count("*").alias("videos"),
            F.count_distinct("playlist_id").alias("playlists"),
            F.sum("views").alias("total_views"),
            F.avg("views").alias("mean_views"),
        )
    )


def retitle_effect(videos: DataFrame, days: int = 7) -> DataFrame:
    """Return each title change with the video's views per day for up to ``days`` before and after it.

    The change occurs at an unknown time between two snapshots, so that interval is excluded from both rates.
    ``pace_ratio`` is ``pace_after / pace_before``, or null unless ``pace_before`` is positive. Each day's title
    and views come from its most recently landed row where both are non-null.
    """
    daily = max_row_per_group(
        videos.dropna(subset=["title", "views"]),
        VIDEO_DAY_KEY,
        ["landed_at", "views", "title"],
    )
    video_window = calendar_day_window("video_id")

    def views_per_day(start_offset: int, end_offset: int) -> Column:
        frame = video_window.rangeBetween(start_offset, end_offset)
        gain = F.last("views").over(frame) - F.first("views").over(frame)
        return F.try_divide(
            gain,
            F.datediff(
                F.last("inserted_date").over(frame),
                F.first("inserted_date").over(frame),
            ),
        )

    return (
        daily.withColumn("pace_so_far", views_per_day(-days, 0))
        .select(
            "video_id",
            F.col("inserted_date").alias("retitled_on"),
            F.lag("title").over(video_window).alias("old_title"),
            F.col("title").alias("new_title"),
            F.lag("pace_so_far").over(video_window).alias("pace_before"),
            views_per_day(0, days).alias("pace_after"),
        )
        .where(F.col("old_title") != F.col("new_title"))
        .withColumn(
            "pace_ratio",
            F.when(
                F.col("pace_before") > 0, F.col("pace_after") / F.col("pace_before")
            ),
        )
    )


def duplicate_uploads(videos: DataFrame) -> DataFrame:
    """Find videos whose latest title duplicates another in the same playlist, after normalizing case and whitespace.

    Each duplicate is listed once with its ``original_id``: the earliest published match, ties broken by smallest id.
    ``views`` and ``original_views`` come from the same rows as the titles and show how the audience was split.
    """
    published = F.min("published_date").alias("published_date")
    latest = max_row_per_group(
        videos.dropna(subset=["title"]),
        PLAYLIST_VIDEO_KEY,
        ["inserted_date", "landed_at", "title", "views"],
        published,
    )
    normalized_title = F.trim(F.regexp_replace(fold_case(F.col("title")), r"\s+", " "))
    uploads = materialize_aggregate(
        latest.withColumn("wording", normalized_title).where(F.col("wording") != "")
    )

    title_key = ["playlist_id", "wording"]
    earliest_upload = F.min(
        F.struct(F.isnull("published_date"), "published_date", "video_id", "views")
    )
    originals = uploads.groupBy(*title_key).agg(
        earliest_upload.alias("original"), F.count("*").alias("uploads")
    )
    return (
        join_skewed(
            uploads, with_size_stats(originals.where(F.col("uploads") > 1)), title_key
        )
        .where(F.col("video_id") != F.col("original.video_id"))
        .select(
            *PLAYLIST_VIDEO_KEY,
            "title",
            F.col("original.video_id").alias("original_id"),
            F.datediff("published_date", "original.published_date").alias(
                "days_after_original"
            ),
            "views",
            F.col("original.views").alias("original_views"),
        )
    )
