"""Channel history analytics: rankings, name changes and entity resolution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewledger.operators.graphs import connected_components
from viewledger.operators.groups import count_by_group, max_row_per_group
from viewledger.operators.joins import join_as_of, join_skewed
from viewledger.operators.ordered import rank_within_group
from viewledger.schemas import PLAYLIST_DAY_KEY
from viewledger.scratch import materialize_if_large


def channel_daily_growth(channels_df: DataFrame) -> DataFrame:
    """Return each playlist's daily subscriber rank and its subscriber, view and rank gains since its last snapshot."""
    daily_df = materialize_if_large(
        max_row_per_group(
            channels_df, PLAYLIST_DAY_KEY, ["landed_at", "subscriber", "views"]
        )
    )
    ranked_df = rank_within_group(daily_df, ["inserted_date"], "subscriber").withColumn(
        "subscriber_rank", F.when(F.col("subscriber").isNotNull(), F.col("rank"))
    )
    playlist_window = Window.partitionBy("playlist_id").orderBy("inserted_date")
    return ranked_df.select(
        *PLAYLIST_DAY_KEY,
        "subscriber",
        "subscriber_rank",
        F.lag("inserted_date").over(playlist_window).alias("previous_date"),
        (F.col("subscriber") - F.lag("subscriber").over(playlist_window)).alias(
            "subscribers_gained"
        ),
        (F.col("views") - F.lag("views").over(playlist_window)).alias("views_gained"),
        (
            F.lag("subscriber_rank").over(playlist_window) - F.col("subscriber_rank")
        ).alias("places_gained"),
    )


def channel_renames(channels_df: DataFrame) -> DataFrame:
    """Return each playlist's name changes, flagging names previously used by the same or another playlist."""
    names_df = max_row_per_group(
        channels_df.dropna(subset=["channel_name"]),
        PLAYLIST_DAY_KEY,
        ["landed_at", "channel_name"],
    )
    history_df = names_df.select(
        "playlist_id",
        F.col("inserted_date").alias("renamed_on"),
        F.lag("channel_name")
        .over(Window.partitionBy("playlist_id").orderBy("inserted_date"))
        .alias("old_name"),
        F.col("channel_name").alias("new_name"),
        F.min("inserted_date")
        .over(Window.partitionBy("playlist_id", "channel_name"))
        .alias("held_since"),
    )
    # Only the first two playlists to use a name are needed: if another playlist used it earlier, one of these did.
    first_use_rank = F.row_number().over(
        Window.partitionBy("new_name").orderBy("held_since", "playlist_id")
    )
    first_uses_df = (
        history_df.where(F.col("renamed_on") == F.col("held_since"))
        .withColumn("seniority", first_use_rank)
        .where(F.col("seniority") <= 2)
        .groupBy("new_name")
        .agg(F.collect_list(F.struct("playlist_id", "held_since")).alias("holders"))
    )
    used_by_other = F.exists(
        "holders",
        lambda holder: (holder["playlist_id"] != F.col("playlist_id"))
        & (holder["held_since"] < F.col("renamed_on")),
    )
    return join_skewed(
        history_df.where(F.col("old_name") != F.col("new_name")),
        first_uses_df,
        ["new_name"],
    ).select(
        "playlist_id",
        "renamed_on",
        "old_name",
        "new_name",
        (F.col("held_since") < F.col("renamed_on")).alias("changed_back"),
        used_by_other.alias("used_by_other"),
    )


def join_channel_as_of(videos_df: DataFrame, channels_df: DataFrame) -> DataFrame:
    """As-of join each video row to its channel's name, subscriber count and snapshot date (``channel_date``)."""
    daily_df = max_row_per_group(
        channels_df, PLAYLIST_DAY_KEY, ["landed_at", "subscriber", "channel_name"]
    )
    lookup_df = daily_df.select(
        *PLAYLIST_DAY_KEY,
        "channel_name",
        "subscriber",
        F.col("inserted_date").alias("channel_date"),
    )
    return join_as_of(videos_df, lookup_df, ["playlist_id"], "inserted_date")


def channel_identity_groups(videos_df: DataFrame, channels_df: DataFrame) -> DataFrame:
    """Group playlists into connected components linked by shared channel names or videos.

    These playlists collide in reports keyed by name or video. ``group_id`` is the group's minimum playlist ID.
    """
    edges_df = _build_playlist_edges(channels_df, "channel_name").unionByName(
        _build_playlist_edges(videos_df, "video_id")
    )
    components_df = connected_components(
        edges_df, "playlist_id", "anchor"
    ).withColumnRenamed("node", "playlist_id")
    counts_df = count_by_group(
        components_df, [F.col("component").alias("group_id")], name="followers"
    )
    members_df = (
        videos_df.select("playlist_id")
        .unionByName(channels_df.select("playlist_id"))
        .distinct()
        .join(components_df, "playlist_id", "left")
        .select("playlist_id", F.coalesce("component", "playlist_id").alias("group_id"))
    )
    group_size = (F.coalesce("followers", F.lit(0)) + 1).alias("group_size")
    return join_skewed(members_df, counts_df, ["group_id"], "left").select(
        *members_df.columns, group_size
    )


def _build_playlist_edges(df: DataFrame, join_key: str) -> DataFrame:
    """Link playlists sharing a ``join_key`` value to their minimum playlist ID, giving n edges instead of n squared."""
    playlist_keys_df = materialize_if_large(
        df.select(join_key, "playlist_id").dropna().distinct()
    )
    anchors_df = (
        playlist_keys_df.groupBy(join_key)
        .agg(F.min("playlist_id").alias("anchor"), F.count("*").alias("holders"))
        .where(F.col("holders") > 1)
    )
    return join_skewed(playlist_keys_df, anchors_df, [join_key]).select(
        "playlist_id", "anchor"
    )
