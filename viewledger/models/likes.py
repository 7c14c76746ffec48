"""Estimate likes for videos with hidden like counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.models.linear import fit_linear, log_scale
from viewledger.operators.joins import join_skewed
from viewledger.operators.snapshots import get_latest_snapshot
from viewledger.scratch import materialize

# Like rates are noisy at low view counts. A video with this many views gets half the sample weight.
_HALF_WEIGHT_VIEWS = 300.0
# Strength of the prior that shrinks each playlist towards the global model, in units of sample weight.
_PRIOR_WEIGHT = 0.3


def estimate_hidden_likes(videos_df: DataFrame) -> DataFrame:
    """Estimate likes for every video with a valid view count in the latest snapshot.

    The log like rate is modelled as a regression on views and age plus a per-playlist offset, shrunk for
    playlists with little data. The model is fitted only on videos whose ``split`` is ``train``. Videos published
    on a day of the month divisible by five are held out as ``test``, so accuracy can be evaluated from the output.
    """
    current_df = materialize(_get_current_videos(videos_df), "videos")
    train_df = current_df.where(F.col("split") == "train")
    log_rate = F.ln((F.col("likes") + 0.5) / (F.col("views") + 1.0))
    weight = (F.col("views") + 1.0) / (F.col("views") + _HALF_WEIGHT_VIEWS)

    global_log_rate = fit_linear(
        train_df,
        [log_scale(F.col("views")), log_scale(F.col("age_days"))],
        log_rate,
        weight,
    )
    offsets_df = train_df.groupBy("playlist_id").agg(
        (
            F.sum(weight * (log_rate - global_log_rate))
            / (F.sum(weight) + _PRIOR_WEIGHT)
        ).alias("level")
    )
    # Cap the prediction at the view count, since a viewer can like a video only once.
    prediction = F.col("views") * F.exp(
        F.least(global_log_rate + F.coalesce("level", F.lit(0.0)), F.lit(0.0))
    )
    return join_skewed(current_df, offsets_df, ["playlist_id"], "left").select(
        "video_id", "split", "views", "likes", prediction.alias("predicted_likes")
    )


def _get_current_videos(videos_df: DataFrame) -> DataFrame:
    return (
        get_latest_snapshot(videos_df)
        .groupBy("video_id")
        .agg(
            F.min("playlist_id").alias("playlist_id"),
            F.max("views").alias("views"),
            F.max("likes").alias("likes"),
            F.datediff(F.max("inserted_date"), F.min("published_date")).alias(
                "age_days"
            ),
            _assign_split(F.max("likes"), F.min("published_date")).alias("split"),
        )
        .where(F.col("views") >= 0)
    )


def _assign_split(likes: Column, published_date: Column) -> Column:
    return (
        F.when(likes.isNull() | (likes < 0), "hidden")
        .when(F.day(published_date) % 5 == 0, "test")
        .otherwise("train")
    )
