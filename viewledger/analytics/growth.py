"""Growth metrics derived from cumulative video counters.

Rows are deduplicated to one reading per day before any window function is applied. Each window partition
therefore has at most one row per run date, regardless of playlist size or the number of duplicates.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from viewledger.functions.arrays import array_median
from viewledger.operators.groups import top_per_group
from viewledger.operators.ordered import median_by_group
from viewledger.operators.videos import deduplicate_readings
from viewledger.schemas import PLAYLIST_DAY_KEY, PLAYLIST_VIDEO_KEY, VIDEO_DAY_KEY
from viewledger.scratch import materialize_aggregate, materialize_if_large


def calendar_day_window(*keys: str) -> WindowSpec:
    """Return a window ordered by ``inserted_date`` whose range frames are measured in calendar days."""
    return Window.partitionBy(*keys).orderBy(F.unix_date("inserted_date"))


def video_daily_growth(videos: DataFrame) -> DataFrame:
    """Compute each video's counter deltas since its previous snapshot, across any gap. Negative deltas are kept."""
    video_window = Window.partitionBy("video_id").orderBy("inserted_date")
    counters = ("views", "likes", "comments")
    gains = (
        (F.col(name) - F.lag(name).over(video_window)).alias(f"{name}_gained")
        for name in counters
    )
    return (
        materialize_aggregate(
            deduplicate_readings(videos, VIDEO_DAY_KEY).select(
                *VIDEO_DAY_KEY, *counters
            )
        )
        .select(
            *VIDEO_DAY_KEY,
            F.lag("inserted_date").over(video_window).alias("previous_date"),
            "views",
            *gains,
        )
        .withColumn(
            "views_per_day",
            F.col("views_gained") / F.datediff("inserted_date", "previous_date"),
        )
    )


def trending_videos(
    videos: DataFrame, as_of: date, days: int = 7, top_n: int = 10
) -> DataFrame:
    """Return each playlist's ``top_n`` videos by views gained in the ``days`` up to ``as_of``, including ties.

    Videos published in that period default to a baseline of zero; older ones need a reading on the start date.
    """
    start = as_of - timedelta(days=days)
    is_end_date = F.col("inserted_date") == as_of
    boundary_views = (
        videos.where(F.col("inserted_date").isin(start, as_of))
        .groupBy(*PLAYLIST_VIDEO_KEY)
        .agg(
            F.max(F.when(is_end_date, F.col("views"))).alias("views"),
            F.max(F.when(~is_end_date, F.col("views"))).alias("start_views"),
            F.min(F.when(is_end_date, F.col("published_date"))).alias("published_date"),
        )
    )
    gain = F.col("views") - F.coalesce(
        "start_views", F.when(F.col("published_date") >= start, 0)
    )
    gains = boundary_views.select(
        *PLAYLIST_VIDEO_KEY, "views", gain.alias("views_gained")
    ).where(F.col("views_gained") > 0)
    return top_per_group(
        materialize_if_large(gains), ["playlist_id"], "views_gained", top_n, "gain_rank"
    )


def rolling_playlist_views(videos: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Compute views gained per playlist and run date, with trailing seven-day and month-to-date totals.

    Gains are computed per video and only across gaps of up to ``max_gap_days``, so added or removed
    videos do not distort the totals.
    """
    reading = F.when(F.col("views").isNotNull(), F.struct("inserted_date", "views"))
    previous_reading = F.last(reading, ignorenulls=True).over(
        calendar_day_window(*PLAYLIST_VIDEO_KEY).rowsBetween(
            Window.unboundedPreceding, -1
        )
    )
    within_max_gap = (
        F.datediff("inserted_date", "previous.inserted_date") <= max_gap_days
    )
    gain = F.coalesce(
        F.when(within_max_gap, F.col("views") - F.col("previous.views")), F.lit(0)
    )
    grain = [*PLAYLIST_DAY_KEY, "video_id"]
    daily_gains = (
        materialize_aggregate(
            deduplicate_readings(videos, grain).select(*grain, "views")
        )
        .withColumn("previous", previous_reading)
        .groupBy(*PLAYLIST_DAY_KEY)
        .agg(F.sum(gain).alias("views_gained"))
    )
    seven_day_window = calendar_day_window("playlist_id").rangeBetween(-6, 0)
    return (
        daily_gains.withColumn(
            "views_gained_7d", F.sum("views_gained").over(seven_day_window)
        )
        .withColumn("month", F.trunc("inserted_date", "month"))
        .withColumn(
            "views_gained_mtd",
            F.sum("views_gained").over(calendar_day_window("playlist_id", "month")),
        )
        .drop("month")
    )


def interpolate_daily_views(videos: DataFrame, max_gap_days: int = 14) -> DataFrame:
    """Return daily views per video, linearly interpolating gaps of up to ``max_gap_days`` (flagged as ``filled``)."""
    video_window = Window.partitionBy("video_id").orderBy("inserted_date")
    intervals = deduplicate_readings(
        videos.dropna(subset=["views"]), VIDEO_DAY_KEY
    ).withColumns(
        {
            "gap": F.datediff(
                F.lead("inserted_date").over(video_window), "inserted_date"
            ),
            "rise": F.lead("views").over(video_window).cast("double") - F.col("views"),
        }
    )
    last_offset = F.when(F.col("gap") <= max_gap_days, F.col("gap") - 1).otherwise(0)
    interpolated_gain = F.coalesce(
        F.col("rise") * F.col("offset") / F.col("gap"), F.lit(0.0)
    )
    return intervals.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), last_offset))
    ).select(
        "video_id",
        F.date_add("inserted_date", "offset").alias("series_date"),
        (F.col("views") + interpolated_gain).alias("views"),
        (F.col("offset") > 0).alias("filled"),
    )


def one_day_gains(videos: DataFrame) -> DataFrame:
    """Compute day-over-day ``views_gained`` where a video has readings on two consecutive days.

    ``published_date`` is the earliest value across the video's history.
    """
    video_window = Window.partitionBy("video_id").orderBy("inserted_date")
    is_consecutive = (
        F.datediff("inserted_date", F.lag("inserted_date").over(video_window)) == 1
    )
    unbounded_window = video_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        deduplicate_readings(videos, VIDEO_DAY_KEY)
        .select(
            *VIDEO_DAY_KEY,
            F.when(
                is_consecutive, F.col("views") - F.lag("views").over(video_window)
            ).alias("views_gained"),
            F.min("published_date").over(unbounded_window).alias("published_date"),
        )
        .where(F.col("views_gained").isNotNull())
    )


def view_anomalies(
    videos: DataFrame, factor: float = 5.0, min_gain: int = 100
) -> DataFrame:
    """Find days when a video's views fell (``drop``) or rose by over ``factor`` times the baseline (``spike``).

    The baseline, ``usual_gain``, is the median gain over the previous seven days and requires at least three
    values. Gains below ``min_gain`` are not flagged as spikes.
    """
    gain = F.col("views_gained")
    anomaly = F.when(gain < 0, "drop").when(
        gain > factor * F.col("usual_gain"), "spike"
    )
    return (
        one_day_gains(videos)
        .withColumn(
            "recent",
            F.collect_list(gain).over(
                calendar_day_window("video_id").rangeBetween(-7, -1)
            ),
        )
        .where((gain < 0) | (gain >= min_gain))
        .withColumn(
            "usual_gain", F.when(F.size("recent") >= 3, array_median(F.col("recent")))
        )
        .select(*VIDEO_DAY_KEY, anomaly.alias("anomaly"), "views_gained", "usual_gain")
        .where(F.col("anomaly").isNotNull())
    )


def views_by_video_age(videos: DataFrame) -> DataFrame:
    """Compute the mean and exact median of day-over-day gains by video age in whole weeks."""
    age_days = F.datediff("inserted_date", "published_date")
    gains = (
        one_day_gains(videos)
        .where(age_days >= 0)
        .withColumn("age_weeks", F.floor(age_days / 7).cast("int"))
    )
    summary = gains.groupBy("age_weeks").agg(
        F.count("*").alias("video_days"),
        F.count_distinct("video_id").alias("videos"),
        F.avg("views_gained").alias("mean_gain"),
    )
    return summary.join(
        median_by_group(gains, ["age_weeks"], "views_gained", "median_gain"),
        "age_weeks",
    )
