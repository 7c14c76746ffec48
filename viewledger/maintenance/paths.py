"""Detect landed files that do not follow the partitioned directory layout."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.functions.keys import extract_dataset, extract_partition_columns
from viewledger.operators.groups import count_by_group
from viewledger.schemas import CHANNELS, VIDEOS


def repair_snapshot_paths(uploads_df: DataFrame) -> DataFrame:
    """Compute the ``proper_key`` for each uploaded object key without moving any files.

    ``layout`` is ``proper`` if the key is already valid, ``bare`` if its playlist directory is missing the
    ``playlist_id=`` prefix, and ``foreign`` if it is not a snapshot file.
    """
    key = F.col("object_key")
    repaired_key = F.col("repaired")
    video_partition = extract_partition_columns(repaired_key, VIDEOS)
    is_snapshot = F.col("inserted_date").isNotNull()
    return (
        count_by_group(uploads_df, ["object_key"], name="uploads")
        .withColumn(
            "repaired",
            F.regexp_replace(key, f"^{VIDEOS.name}/(?=[^/=]+/)", "$0playlist_id="),
        )
        .withColumn(
            "inserted_date",
            F.coalesce(
                video_partition["inserted_date"],
                extract_partition_columns(key, CHANNELS)["inserted_date"],
            ),
        )
        .select(
            key,
            "uploads",
            F.when(~is_snapshot, "foreign")
            .when(repaired_key == key, "proper")
            .otherwise("bare")
            .alias("layout"),
            extract_dataset(key).alias("dataset"),
            F.when(is_snapshot, video_partition["playlist_id"]).alias("playlist_id"),
            "inserted_date",
            F.when(is_snapshot, repaired_key).alias("proper_key"),
        )
    )
