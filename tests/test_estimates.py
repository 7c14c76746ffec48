"""Tests that compare sketches with exact results and evaluate models on held-out data."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import functions as F

from tests.comparison import collect_sorted_rows
from tests.rows import jan, video, videos
from viewledger.analytics import sketches
from viewledger.models import forecasts, lda, likes, linear, queries, segments, topics
from viewledger.operators.videos import get_latest_playlist_videos
from viewledger.sources.tables import load_videos


def mean_absolute_log_error(predicted, actual) -> float:
    return float(np.mean(np.abs(np.log1p(predicted) - np.log1p(actual))))


@pytest.fixture(params=["sample", "awkward"])
def history(spark, request):
    return load_videos(spark, request.getfixturevalue(f"{request.param}_dir"))


def test_approx_distinct_counts_are_within_tolerance_for_every_group(history):
    ids_by_group = defaultdict(list)
    for playlist, day, video_id in history.select(
        "playlist_id", "inserted_date", "video_id"
    ).collect():
        week = day - timedelta(days=day.weekday())
        for group in (
            ("playlist_week", playlist, week),
            ("playlist", playlist, None),
            ("week", None, week),
        ):
            ids_by_group[group].append(video_id)
        ids_by_group["total", None, None].append(video_id)

    estimates = {
        row[:3]: row[3:] for row in sketches.approx_distinct_videos(history).collect()
    }
    assert estimates.keys() == ids_by_group.keys()
    for group, ids in ids_by_group.items():
        assert estimates[group] == (
            len(ids),
            pytest.approx(len(set(ids)), rel=0.05, abs=2),
        )


def test_sketches_stay_accurate_at_high_cardinality(spark):
    count, base = 400_000, 2**60
    df = spark.range(count).selectExpr(
        "string(id) AS video_id",
        "'P' AS playlist_id",
        "DATE '2025-01-01' AS inserted_date",
        f"{base} + 2 * id + 1 AS views",
    )
    assert sketches.approx_distinct_videos(df).first().approx_videos == pytest.approx(
        count, rel=0.03
    )

    summary = sketches.approx_view_quantiles(df).first()
    assert (summary.value_count, summary.min_views, summary.max_views) == (
        count,
        base + 1,
        base + 2 * count - 1,
    )
    for name, quantile in sketches.QUANTILES.items():
        rank, is_input_value = divmod(summary[name] - base, 2)
        assert is_input_value and abs(rank - quantile * count) <= 0.002 * count


def test_approx_quantiles_are_input_values_within_rank_tolerance(history):
    views_by_date = defaultdict(list)
    for day, views in collect_sorted_rows(
        history.dropna(subset=["views"]), "inserted_date", "views"
    ):
        views_by_date[day].append(views)
    summaries = sketches.approx_view_quantiles(history).collect()
    assert {row.inserted_date for row in summaries} == views_by_date.keys()
    for row in summaries:
        values = views_by_date[row.inserted_date]
        for name, quantile in sketches.QUANTILES.items():
            rank_errors = [
                abs(rank - quantile * len(values))
                for rank, value in enumerate(values, 1)
                if value == row[name]
            ]
            assert min(rank_errors) <= 0.002 * len(values) + 1


def test_week_views_forecast_outperforms_constant_baseline(spark, sample_dir):
    labeled = queries.predict_week_views(spark, sample_dir).dropna().toPandas()
    baseline_error = mean_absolute_log_error(
        labeled.actual_gain.median(), labeled.actual_gain
    )
    assert len(labeled) > 500
    assert (
        mean_absolute_log_error(labeled.predicted_gain, labeled.actual_gain)
        < 0.3 * baseline_error
    )


def test_week_views_forecast_is_valid_and_does_not_leak_future_data(history):
    cutoff = jan(24)
    perturbed_df = history.withColumn(
        "views", F.when(F.col("inserted_date") > cutoff, 7).otherwise(F.col("views"))
    )
    predictions, perturbed_predictions = (
        dict(
            collect_sorted_rows(
                forecasts.predict_week_views(df, cutoff), "video_id", "predicted_gain"
            )
        )
        for df in (history, perturbed_df)
    )
    cutoff_df = history.where(
        (F.col("inserted_date") == cutoff) & F.col("views").isNotNull()
    )
    assert predictions.keys() == {
        video_id for (video_id,) in collect_sorted_rows(cutoff_df, "video_id")
    }
    assert all(0 <= gain < math.inf for gain in predictions.values())
    assert perturbed_predictions == predictions


def test_like_estimates_outperform_constant_rate_on_held_out_videos(spark, sample_dir):
    result = queries.estimate_hidden_likes(spark, sample_dir).toPandas()
    train = result[(result.split == "train") & (result.views > 0)]
    test = result[result.split == "test"]
    baseline_error = mean_absolute_log_error(
        test.views * (train.likes / train.views).median(), test.likes
    )
    assert len(test) > 200
    assert (
        mean_absolute_log_error(test.predicted_likes, test.likes)
        < 0.55 * baseline_error
    )


def test_like_estimates_are_valid_and_do_not_leak_held_out_labels(history):
    result = likes.estimate_hidden_likes(history).collect()
    is_held_out = F.col("video_id").isin(
        [row.video_id for row in result if row.split == "test"]
    )
    perturbed_df = history.withColumn(
        "likes", F.when(is_held_out, 123).otherwise(F.col("likes"))
    )

    assert all(
        (row.split == "hidden") == (row.likes is None or row.likes < 0)
        for row in result
    )
    assert all(0 <= row.predicted_likes < math.inf for row in result)
    perturbed_predictions = dict(
        collect_sorted_rows(
            likes.estimate_hidden_likes(perturbed_df), "video_id", "predicted_likes"
        )
    )
    assert perturbed_predictions == pytest.approx(
        {row.video_id: row.predicted_likes for row in result}, rel=1e-9
    )


def test_models_handle_single_row_input(spark):
    df = videos(
        spark, video("v", "P", jan(24), 50, likes=0, published=None, title=None)
    )
    assert forecasts.predict_week_views(df, jan(24)).collect() == [("v", 50, 0.0)]
    assert likes.estimate_hidden_likes(df).first().predicted_likes == pytest.approx(
        50 * 0.5 / 51
    )
    assert segments.playlist_segments(df).collect() == [
        ("P", math.log1p(50), math.log(1 / 50), math.log(1 / 50), 0)
    ]
    assert topics.title_topics(df).collect() == [("P", None, None, 1, 50, 1.0, 1.0)]


def test_assigns_distinct_segments_when_fewer_playlists_than_segments(spark):
    df = videos(
        spark, video("a", "large", jan(1), 5000), video("b", "small", jan(1), 5)
    )
    assert collect_sorted_rows(
        segments.playlist_segments(df), "playlist_id", "segment"
    ) == [("large", 1), ("small", 0)]


def test_segments_have_low_inertia_and_are_ordered_by_reach(spark, sample_dir):
    result = queries.playlist_segments(spark, sample_dir).toPandas()
    features = result[list(segments.FEATURES)]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(result.segment).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)

    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and centroids.reach.is_monotonic_increasing
    )
    assert (
        squared_distances[np.arange(len(result)), result.segment].sum()
        <= 0.5 * (scaled_features**2).to_numpy().sum()
    )
    assert np.mean(squared_distances.argmin(axis=1) == result.segment) >= 0.95


def test_topic_model_recovers_themes_from_synthetic_titles(spark):
    rng = random.Random(0)
    themes = {
        "food": "soup noodle spice baking curry salad",
        "sport": "goal match league coach striker derby",
        "money": "рынок акции банк вклад курс налог",
    }
    rows = [
        video(
            f"{theme}{i}",
            theme,
            jan(1),
            title=" ".join(rng.sample(theme_words.split(), 4)).title(),
        )
        for theme, theme_words in themes.items()
        for i in range(100)
    ]
    rows.append(video("x", "none", jan(1), title="2024 🎬"))
    assignments = topics.assign_topics(videos(spark, *rows), topics=3).collect()

    topic_counts = Counter(
        (row.playlist_id, row.topic, row.top_words) for row in assignments
    )
    assert topic_counts.pop(("none", None, None)) == 1
    main_topics = topic_counts.most_common(3)
    assert len({topic for (_, topic, _), _ in main_topics}) == 3
    for (theme, _, top_words), count in main_topics:
        assert count >= 95 and set(top_words.split()) <= set(themes[theme].split())


def test_assigns_topic_to_every_title_when_vocabulary_exceeds_bucket_count(spark):
    df = videos(
        spark, *(video(str(n), "P", jan(1), title=f"word{n}") for n in range(21_000))
    )
    assignments_df = topics.assign_topics(df, topics=2, buckets=500)
    assert collect_sorted_rows(
        assignments_df.agg(F.count("topic"), F.count("top_words"))
    ) == [(21_000, 21_000)]


@pytest.mark.parametrize("seed", [0, -(1 << 40)])
def test_batched_lda_matches_mllib(spark, seed):
    rng = random.Random(1)
    vocabulary = [7 * i % 40 for i in range(40)]
    rows = [
        (doc_id, rng.choices(vocabulary, k=rng.randrange(8))) for doc_id in range(600)
    ]
    docs_df = (
        spark.createDataFrame(rows, "id int, terms array<bigint>")
        .repartition(3, "id")
        .sortWithinPartitions("id")
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        list(map(str, vocabulary)), inputCol="names", outputCol="features"
    )
    features_df = vectorizer.transform(
        docs_df.withColumn("names", F.col("terms").cast("array<string>"))
    )
    mllib_model = LDA(
        k=4, seed=seed, maxIter=3, subsamplingRate=1.0, learningOffset=1.0
    ).fit(features_df)

    model = lda.fit_topics(docs_df, vocabulary, topics=4, passes=3, seed=seed)

    assert model.weights == pytest.approx(
        mllib_model.topicsMatrix().toArray(), rel=1e-6
    )
    assert model.prior == pytest.approx(
        mllib_model.estimatedDocConcentration().toArray(), rel=1e-6
    )
    topic_distributions = {
        row.id: row.topicDistribution.toArray()
        for row in mllib_model.transform(features_df).collect()
    }
    dominant_topics = dict(
        docs_df.select(
            "id", lda.predict_dominant_topic(spark, model, F.col("terms"))
        ).collect()
    )
    assert dominant_topics == {
        doc_id: probs.argmax() if probs.any() else None
        for doc_id, probs in topic_distributions.items()
    }


def test_assigns_topic_to_single_title_despite_empty_minibatches(spark):
    assignments_df = topics.assign_topics(
        videos(spark, video("a", "P", jan(1), title="Soup")), topics=2
    )
    assert collect_sorted_rows(assignments_df, "video_id", "top_words") == [
        ("a", "soup")
    ]


def test_fit_linear_is_accurate_on_small_input(spark):
    train_df = spark.range(3).selectExpr("id", "2D * id + 1 AS label")
    prediction = linear.fit_linear(train_df, [F.col("id")], F.col("label"))
    assert [
        value for (value,) in collect_sorted_rows(train_df, prediction)
    ] == pytest.approx([1, 3, 5], abs=0.02)


def test_topic_shares_account_for_every_current_video(spark, tiny_dir):
    shares_df = (
        queries.title_topics(spark, tiny_dir)
        .groupBy("playlist_id")
        .agg(F.sum("videos"), F.sum("video_share"))
    )
    video_counts_df = (
        get_latest_playlist_videos(load_videos(spark, tiny_dir))
        .groupBy("playlist_id")
        .count()
    )
    assert collect_sorted_rows(shares_df) == [
        (playlist, count, pytest.approx(1))
        for playlist, count in collect_sorted_rows(video_counts_df)
    ]
