"""Forecasts of channel subscribers and video view gains."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewledger.functions.arrays import array_median
from viewledger.models.linear import fit_linear, from_log_scale, log_scale
from viewledger.operators.videos import deduplicate_readings
from viewledger.schemas import PLAYLIST_DAY_KEY, VIDEO_DAY_KEY
from viewledger.scratch import materialize


def forecast_subscribers(
    channels_df: DataFrame, as_of: date, lookback_days: int = 28, horizon_days: int = 30
) -> DataFrame:
    """Fit a least-squares line to each playlist's subscribers over the last ``lookback_days`` and extrapolate it.

    Playlists need at least three days with a non-null value. Missing days are skipped, not imputed.
    """
    observations_df = (
        channels_df.where(
            F.col("inserted_date").between(
                as_of - timedelta(days=lookback_days - 1), as_of
            )
        )
        .dropna(subset=["subscriber"])
        .groupBy(*PLAYLIST_DAY_KEY)
        .agg(F.max("subscriber").alias("subscriber"))
        .withColumn("day", F.datediff("inserted_date", F.lit(as_of)))
    )
    intercept = F.regr_intercept("subscriber", "day")
    slope = F.regr_slope("subscriber", "day")
    return (
        observations_df.groupBy("playlist_id")
        .agg(
            F.count("*").alias("points"),
            intercept.alias("fitted_subscribers"),
            (intercept + slope * horizon_days).alias("forecast_subscribers"),
        )
        .where(F.col("points") >= 3)
    )


def predict_week_views(videos_df: DataFrame, cutoff: date) -> DataFrame:
    """Predict the view gain over the next seven days for each video with a reading on ``cutoff``.

    The history up to the cutoff is split into weeks, each labelled with the following week's gain. The
    model predicts the log-scale difference between that gain and the current growth rate from the video's
    view count, age and growth rate stability. Rows dated after the cutoff are never read.
    """
    weekly_df = materialize(
        _build_weekly_features(
            videos_df.where(F.col("inserted_date") <= cutoff), cutoff
        ),
        "video-weeks",
    )
    log_rate = log_scale(7 * F.col("median_pace"))
    log_views = log_scale(F.col("views"))
    log_age = log_scale(F.col("age_days"))
    is_rate_missing = F.col("median_pace").isNull().cast("double")
    features = [
        log_rate,
        log_scale(7 * F.col("mean_pace")) - log_rate,
        log_scale(7 * F.col("last_pace")) - log_rate,
        log_views,
        log_age,
        F.exp(-log_age),
        F.col("age_days").isNull(),
        is_rate_missing,
        is_rate_missing * log_views,
        is_rate_missing * log_age,
    ]
    residual = F.when(
        F.col("next_gain").isNotNull(), log_scale(F.col("next_gain")) - log_rate
    )
    prediction = from_log_scale(log_rate + fit_linear(weekly_df, features, residual))
    return weekly_df.where(F.col("weeks_back") == 0).select(
        "video_id",
        F.col("views").alias("cutoff_views"),
        prediction.alias("predicted_gain"),
    )


def with_actual_gain(
    predictions_df: DataFrame, videos_df: DataFrame, cutoff: date
) -> DataFrame:
    """Add ``actual_gain`` to each prediction, clipped at zero and null if there is no reading a week later."""
    actuals_df = deduplicate_readings(
        videos_df.where(F.col("inserted_date") == cutoff + timedelta(days=7)),
        ["video_id"],
    )
    gain = F.col("views") - F.col("cutoff_views")
    return predictions_df.join(actuals_df, "video_id", "left").select(
        "video_id",
        "cutoff_views",
        F.when(gain < 0, 0).otherwise(gain).alias("actual_gain"),
        "predicted_gain",
    )


def _build_weekly_features(videos_df: DataFrame, cutoff: date) -> DataFrame:
    """Compute views, age, daily growth rates and next week's gain for each video and week that ends with a reading."""
    video_window = Window.partitionBy("video_id").orderBy("inserted_date")
    views_delta = F.col("views").cast("double") - F.lag("views").over(video_window)
    days_back = F.datediff(F.lit(cutoff), "inserted_date")
    daily_rate = F.when(F.col("change") < 0, 0.0).otherwise(F.col("change"))
    next_week_window = (
        Window.partitionBy("video_id").orderBy("weeks_back").rangeBetween(-1, -1)
    )
    return (
        deduplicate_readings(videos_df.dropna(subset=["views"]), VIDEO_DAY_KEY)
        .withColumn(
            "change",
            views_delta
            / F.datediff("inserted_date", F.lag("inserted_date").over(video_window)),
        )
        .withColumn("weeks_back", F.floor(days_back / 7))
        .groupBy("video_id", "weeks_back")
        .agg(
            F.max(F.when(days_back == 7 * F.col("weeks_back"), F.col("views"))).alias(
                "views"
            ),
            F.datediff(F.max("inserted_date"), F.min("published_date")).alias(
                "age_days"
            ),
            array_median(F.collect_list(daily_rate)).alias("median_pace"),
            F.avg(daily_rate).alias("mean_pace"),
            F.max_by(daily_rate, "inserted_date").alias("last_pace"),
        )
        .where(F.col("views").isNotNull())
        .withColumn(
            "next_gain",
            F.max("views").over(next_week_window).cast("double") - F.col("views"),
        )
    )
