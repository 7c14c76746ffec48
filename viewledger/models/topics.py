"""Topic modelling of video titles, with per-channel topic metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewledger.functions.text import words
from viewledger.models.lda import fit_topics, predict_dominant_topic
from viewledger.operators.groups import count_by_group, max_row_per_group
from viewledger.operators.videos import select_snapshots
from viewledger.schemas import PLAYLIST_VIDEO_KEY
from viewledger.scratch import materialize

_LABEL_WORDS = 5
_PASSES = 20


def title_topics(
    videos_df: DataFrame, topics: int = 8, buckets: int = 1 << 17, seed: int = 0
) -> DataFrame:
    """Return the ``top_words`` and the video and view totals and shares for each playlist and topic.

    A topic whose ``view_share`` exceeds its ``video_share`` gets more views per video than the rest of the playlist.
    """
    playlist_window = Window.partitionBy("playlist_id")
    return (
        assign_topics(videos_df, topics, buckets, seed)
        .groupBy("playlist_id", "topic", "top_words")
        .agg(F.count("*").alias("videos"), F.sum("views").alias("total_views"))
        .withColumn(
            "video_share", F.col("videos") / F.sum("videos").over(playlist_window)
        )
        .withColumn(
            "view_share",
            F.try_divide("total_views", F.sum("total_views").over(playlist_window)),
        )
    )


def assign_topics(
    videos_df: DataFrame, topics: int = 8, buckets: int = 1 << 17, seed: int = 0
) -> DataFrame:
    """Fit latent Dirichlet allocation to the titles of all current videos and assign each its dominant ``topic``.

    Each pass samples titles with replacement at a fraction of 1.0. Words are hashed into ``buckets`` to bound the
    model size regardless of vocabulary size. Titles with no words are retained with a null topic.
    """
    current_df = max_row_per_group(
        select_snapshots(videos_df, "latest"), PLAYLIST_VIDEO_KEY, ["views", "title"]
    )
    title_words = words(F.coalesce("title", F.lit(""))).alias("words")
    terms = F.transform("words", lambda word: F.pmod(F.xxhash64(word), buckets))
    titles_df = materialize(
        current_df.select(*PLAYLIST_VIDEO_KEY, "views", title_words), "titles"
    ).withColumn("terms", terms)
    # Exclude empty hash buckets so their prior mass does not outweigh the observed words.
    vocabulary = sorted(
        (term for (term,) in titles_df.select(F.explode("terms")).distinct().collect()),
        key=str,
    )
    if not vocabulary:
        null_topic_cols = {
            "topic": F.lit(None).cast("int"),
            "top_words": F.lit(None).cast("string"),
        }
        return titles_df.drop("words", "terms").withColumns(null_topic_cols)

    spark = videos_df.sparkSession
    # Deterministic partitioning and row order make the seeded fit reproducible.
    repartitioned_df = titles_df.repartition(
        spark.sparkContext.defaultParallelism, *PLAYLIST_VIDEO_KEY
    )
    model = fit_topics(
        repartitioned_df.sortWithinPartitions(*PLAYLIST_VIDEO_KEY),
        vocabulary,
        topics,
        _PASSES,
        seed,
    )

    assignments_df = titles_df.withColumn(
        "topic", predict_dominant_topic(spark, model, F.col("terms"))
    )
    assignments_df = materialize(
        assignments_df.select(*PLAYLIST_VIDEO_KEY, "views", "topic", "words"), "topics"
    )
    return assignments_df.drop("words").withColumn(
        "top_words",
        F.try_element_at(_build_topic_labels(assignments_df), F.col("topic")),
    )


def _build_topic_labels(assignments_df: DataFrame) -> Column:
    """Build a topic-to-label map, scoring words by frequency and topic specificity to downweight stop words."""
    word_counts_df = count_by_group(
        assignments_df.select("topic", F.explode("words").alias("word")),
        ["topic", "word"],
    )
    relevance = F.col("row_count") ** 2 / F.sum("row_count").over(
        Window.partitionBy("word")
    )
    rank = F.row_number().over(
        Window.partitionBy("topic").orderBy(F.desc("telling"), "word")
    )
    top_words_df = (
        word_counts_df.withColumn("telling", relevance)
        .withColumn("place", rank)
        .where(F.col("place") <= _LABEL_WORDS)
    )
    label = F.array_join(
        F.sort_array(F.collect_list(F.struct("place", "word")))["word"], " "
    ).alias("label")
    return (
        top_words_df.groupBy("topic")
        .agg(label)
        .agg(F.map_from_entries(F.collect_list(F.struct("topic", "label"))))
        .scalar()
    )
