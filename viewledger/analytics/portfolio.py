"""Playlist-level metrics: size, engagement, view concentration, publishing cadence and video churn."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewledger.functions.arrays import find_missing_ranges, find_positions
from viewledger.functions.counters import to_wide_decimal
from viewledger.functions.dates import month_key, trailing_month_keys
from viewledger.operators.groups import (
    above_group_average,
    count_by_group,
    distinct_values,
    max_row_per_group,
)
from viewledger.operators.joins import join_skewed
from viewledger.operators.ordered import (
    median_by_group,
    rank_within_group,
    with_running_totals,
)
from viewledger.operators.videos import get_latest_playlist_videos, deduplicate_readings
from viewledger.schemas import PLAYLIST_DAY_KEY, PLAYLIST_VIDEO_KEY
from viewledger.scratch import (
    materialize_aggregate,
    with_size_stats,
    materialize_if_large,
    small_scan_settings,
)


def channel_scorecard(videos: DataFrame, channels: DataFrame) -> DataFrame:
    """Return each playlist's latest channel name and subscribers, with views and engagement for its current videos."""
    profiles = max_row_per_group(
        channels,
        ["playlist_id"],
        ["inserted_date", "landed_at", "subscriber", "channel_name"],
    )
    # The latest snapshots are a small subset of the history; materializing them avoids scanning it twice.
    latest = materialize_if_large(
        get_latest_playlist_videos(videos).select(
            "playlist_id", "views", "likes", "comments"
        )
    )
    totals = latest.groupBy("playlist_id").agg(
        F.count("*").alias("video_count"),
        F.sum("views").alias("total_views"),
        _rate_per_view("likes").alias("like_rate"),
        _rate_per_view("comments").alias("comment_rate"),
    )
    metric_columns = [
        "video_count",
        "total_views",
        "median_views",
        "like_rate",
        "comment_rate",
    ]
    return (
        totals.join(
            median_by_group(latest, ["playlist_id"], "views", "median_views"),
            "playlist_id",
            "left",
        )
        .join(profiles, "playlist_id", "full")
        .fillna({"video_count": 0})
        .select("playlist_id", "channel_name", "subscriber", *metric_columns)
    )


def _rate_per_view(counter: str) -> Column:
    """Divide the sum of ``counter`` by the sum of views, using only rows where both are non-null."""
    both_non_null = F.col(counter).isNotNull() & F.col("views").isNotNull()
    return F.try_divide(
        *(
            F.sum(F.when(both_non_null, F.col(name).cast("double")))
            for name in (counter, "views")
        )
    )


def monthly_likes(videos: DataFrame, as_of: date) -> DataFrame:
    """Aggregate videos and likes per playlist for the last twelve publication months, with year-over-year change."""
    monthly_totals = (
        get_latest_playlist_videos(videos)
        .groupBy(
            "playlist_id", month_key(F.col("published_date")).alias("published_month")
        )
        .agg(
            F.struct(F.count("*").alias("videos"), F.sum("likes").alias("likes")).alias(
                "totals"
            )
        )
    )
    month = F.col("published_month")
    in_last_two_years = month.isin(trailing_month_keys(as_of, 23))
    totals_by_month = F.map_from_entries(
        F.collect_list(F.when(in_last_two_years, F.struct(month, "totals")))
    )

    def get_monthly_total(key: Column, metric: str) -> Column:
        return F.coalesce(F.try_element_at("by_month", key)[metric], F.lit(0))

    yoy_change_pct = F.try_divide(
        100.0 * (F.col("total_likes") - F.col("likes_year_before")), "likes_year_before"
    )
    return (
        monthly_totals.groupBy("playlist_id")
        .agg(totals_by_month.alias("by_month"))
        .withColumn("published_month", F.explode(F.lit(trailing_month_keys(as_of))))
        .select(
            "playlist_id",
            month,
            get_monthly_total(month, "videos").alias("video_count"),
            get_monthly_total(month, "likes").alias("total_likes"),
            get_monthly_total(month - 100, "likes").alias("likes_year_before"),
        )
        .withColumn("change_pct", yoy_change_pct)
    )


def publication_subtotals(videos: DataFrame) -> DataFrame:
    """Roll up current video counts and views at each ``grain``: publication month, year, playlist and grand total."""
    rollup_columns = ["playlist_id", "published_year", "published_month"]
    monthly_totals = (
        get_latest_playlist_videos(videos)
        .withColumn("published_year", F.year("published_date"))
        .withColumn("published_month", month_key(F.col("published_date")))
        .groupBy(*rollup_columns)
        .agg(F.count("*").alias("videos"), F.sum("views").alias("views"))
    )
    grain = F.get(
        F.lit(["month", "year", "playlist", "total"]), F.bit_count(F.grouping_id())
    )
    return (
        monthly_totals.rollup(*rollup_columns)
        .agg(
            grain.alias("grain"),
            F.sum("videos").alias("video_count"),
            F.sum("views").alias("total_views"),
        )
        .select("grain", *rollup_columns, "video_count", "total_views")
    )


def videos_above_playlist_average(videos: DataFrame) -> DataFrame:
    """Return videos with views above their playlist's mean in each snapshot, ranked within the playlist."""
    grain = [*PLAYLIST_DAY_KEY, "video_id"]
    daily = materialize_aggregate(
        deduplicate_readings(videos.dropna(subset=["views"]), grain).select(
            *grain, "views"
        )
    )
    # Filter before ranking: rows at or below the mean cannot affect the ranks of rows above it.
    above_average = materialize_if_large(
        above_group_average(daily, PLAYLIST_DAY_KEY, "views", "average_views")
    )
    with small_scan_settings(videos.sparkSession):
        return rank_within_group(above_average, PLAYLIST_DAY_KEY, "views", "views_rank")


def view_concentration(videos: DataFrame) -> DataFrame:
    """Compute each playlist's top-decile view share, videos needed to reach 80 percent of views, and Gini index.

    All three use running totals over a histogram of views in descending order, avoiding pairwise comparisons.
    """
    valid_videos = get_latest_playlist_videos(videos).where(F.col("views") >= 0)
    histogram = count_by_group(valid_videos, ["playlist_id", "views"], name="tied")
    views = to_wide_decimal(F.col("views"))
    frequency = F.col("tied")
    weights = {"videos": frequency, "held": views * frequency}
    running_totals = with_running_totals(
        histogram, ["playlist_id"], "views", weights, descending=True
    )
    videos_above = F.col("videos_before")
    video_count = F.col("videos_total")
    total_views = F.col("held_total")

    def clamp_to_frequency(count: Column) -> Column:
        return F.greatest(F.least(count, frequency), F.lit(0))

    top_decile_count = clamp_to_frequency(F.ceil(video_count / 10) - videos_above)
    # Scale by 5 so that the comparison with the 80 percent threshold is exact.
    shortfall = F.least(
        4 * total_views - 5 * F.col("held_before"), 5 * views * frequency
    )
    videos_for_80_pct = F.when(
        shortfall > 0, F.call_function("div", shortfall - 1, 5 * views) + 1
    ).otherwise(0)
    gini_weight = video_count - 2 * videos_above - frequency
    return (
        running_totals.where(total_views > 0)
        .groupBy("playlist_id")
        .agg(
            F.max(video_count).alias("videos"),
            (F.sum(views * top_decile_count) / F.max(total_views).cast("double")).alias(
                "top_tenth_share"
            ),
            F.sum(videos_for_80_pct).alias("videos_for_80_pct"),
            (
                F.sum(views * frequency * gini_weight)
                / F.max(video_count * total_views).cast("double")
            ).alias("gini"),
        )
    )


def publishing_cadence(videos: DataFrame) -> DataFrame:
    """Compute each playlist's all-time active days, longest streak and gap, and busiest weekday (1 is Monday)."""
    dated_videos = deduplicate_readings(
        videos.dropna(subset=["published_date"]), PLAYLIST_VIDEO_KEY
    )
    playlist_window = Window.partitionBy("playlist_id").orderBy("published_date")
    gap_days = (
        F.datediff("published_date", F.lag("published_date").over(playlist_window)) - 1
    )
    streak_start = F.max(
        F.when(~F.col("pause").eqNullSafe(0), F.col("published_date"))
    ).over(playlist_window)
    weekday_counts = F.array(
        *(
            F.sum(
                F.when(
                    F.weekday("published_date") == day, F.col("row_count")
                ).otherwise(0)
            )
            for day in range(7)
        )
    )
    return (
        count_by_group(dated_videos, ["playlist_id", "published_date"])
        .withColumn("pause", gap_days)
        .withColumn("streak", F.datediff("published_date", streak_start) + 1)
        .groupBy("playlist_id")
        .agg(
            F.sum("row_count").alias("videos"),
            F.count("*").alias("active_days"),
            F.max("published_date").alias("last_published"),
            F.max("streak").alias("longest_streak"),
            F.coalesce(F.max("pause"), F.lit(0)).alias("longest_pause"),
            F.array_position(weekday_counts, F.array_max(weekday_counts))
            .cast("int")
            .alias("busiest_weekday"),
        )
    )


def snapshot_changes(videos: DataFrame) -> DataFrame:
    """Build a change feed of videos ``added``, ``removed`` or ``returned`` between consecutive playlist snapshots.

    Each video's history is reduced to the ranges of playlist runs it is missing from. Each range starts with
    a removal and ends with an addition or return, except at the boundaries of the playlist's history.
    """
    playlist_dates = (
        distinct_values(videos, PLAYLIST_DAY_KEY)
        .groupBy("playlist_id")
        .agg(F.sort_array(F.collect_list("inserted_date")).alias("calendar"))
    )
    video_dates = videos.groupBy(*PLAYLIST_VIDEO_KEY).agg(
        F.collect_set("inserted_date").alias("seen")
    )
    missing_ranges = find_missing_ranges(
        find_positions(F.col("seen"), F.col("calendar")), F.lit(1), F.size("calendar")
    )
    end_change_type = F.when(F.col("start") == 1, "added").otherwise("returned")
    change_events = F.stack(
        F.lit(2), "start", F.lit("removed"), F.col("end") + 1, end_change_type
    )
    return (
        join_skewed(video_dates, with_size_stats(playlist_dates), ["playlist_id"])
        .where(F.size("seen") < F.size("calendar"))
        .select(*PLAYLIST_VIDEO_KEY, "calendar", F.inline(missing_ranges))
        .select(
            *PLAYLIST_VIDEO_KEY, "calendar", change_events.alias("run", "change_type")
        )
        .where(F.col("run").between(2, F.size("calendar")))
        .select(
            "playlist_id",
            F.get("calendar", F.col("run") - 1).alias("inserted_date"),
            "video_id",
            F.get("calendar", F.col("run") - 2).alias("previous_date"),
            "change_type",
        )
    )
