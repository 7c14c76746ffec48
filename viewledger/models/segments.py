"""Cluster playlists by reach and engagement."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.functions.counters import to_wide_decimal
from viewledger.operators.videos import get_latest_playlist_videos
from viewledger.scratch import materialize
from viewledger.session import cached, run_concurrently

FEATURES = ("reach", "like_level", "comment_level")


def build_playlist_features(videos_df: DataFrame) -> DataFrame:
    """Compute each playlist's mean views, likes per view and comments per view, all on a log scale.

    Only current videos with at least one view and valid like and comment counts are included.
    """
    valid_df = get_latest_playlist_videos(videos_df).where(
        (F.col("views") > 0) & (F.col("likes") >= 0) & (F.col("comments") >= 0)
    )
    views, likes, comments = (
        F.sum(to_wide_decimal(F.col(name))).cast("double")
        for name in ("views", "likes", "comments")
    )
    return valid_df.groupBy("playlist_id").agg(
        F.log1p(views / F.count("*")).alias("reach"),
        F.ln((1 + likes) / views).alias("like_level"),
        F.ln((1 + comments) / views).alias("comment_level"),
    )


def playlist_segments(
    videos_df: DataFrame, num_segments: int = 4, num_inits: int = 4
) -> DataFrame:
    """Return each playlist's features and ``segment``, assigned by k-means on the standardized features.

    K-means can converge to a poor local optimum, so the lowest-cost model of ``num_inits`` runs is used.
    Segments are numbered from 0 by increasing reach, which keeps segment IDs comparable between runs.
    """
    features_df = materialize(build_playlist_features(videos_df), "profiles")
    # K-means fails if k exceeds the number of distinct points.
    k = features_df.select(*FEATURES).distinct().limit(num_segments).count()
    if k < 2:
        return features_df.withColumn("segment", F.lit(0))

    feature_stats = features_df.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in FEATURES)
    ).first()
    scaled_features = (
        (F.col(name) - mean) / (stddev or 1.0)
        for name, (mean, stddev) in zip(FEATURES, feature_stats)
    )
    scaled_df = features_df.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    estimators = [
        KMeans(k=k, seed=seed, maxIter=50, tol=1e-3) for seed in range(num_inits)
    ]
    with cached(scaled_df):
        models = run_concurrently(
            videos_df.sparkSession,
            lambda estimator: estimator.fit(scaled_df),
            estimators,
        )
    best_model = min(models, key=lambda model: model.summary.trainingCost)

    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    segment_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    return best_model.transform(scaled_df).select(
        *features_df.columns, F.get(segment_ids, "prediction").alias("segment")
    )
