"""Test helpers for building snapshot rows and raw API responses."""

import json
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.awkward import write_tables
from viewledger.schemas import VIDEOS

VIDEO_SCHEMA = (
    "video_id string, title string, published_date date, views bigint, likes bigint, favorite bigint, "
    "comments bigint, playlist_id string, inserted_date date, landed_at timestamp_ntz"
)
CHANNEL_SCHEMA = (
    "channel_name string, subscriber bigint, views bigint, videos bigint, "
    "playlist_id string, inserted_date date, landed_at timestamp_ntz"
)


def jan(day: int) -> date:
    return date(2025, 1, day)


def noon(day: date) -> datetime:
    return datetime(day.year, day.month, day.day, 12)


def video(
    video_id,
    playlist,
    day,
    views=1,
    *,
    likes=0,
    comments=0,
    title="t",
    published=jan(1),
    landed=None,
) -> tuple:
    return (
        video_id,
        title,
        published,
        views,
        likes,
        0,
        comments,
        playlist,
        day,
        landed or noon(day),
    )


def channel(name, playlist, day, subscriber_count=1, *, landed=None) -> tuple:
    return (name, subscriber_count, 0, 0, playlist, day, landed or noon(day))


def videos(spark: SparkSession, *rows: tuple) -> DataFrame:
    return create_df(spark, rows, VIDEO_SCHEMA)


def create_channels_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    return create_df(spark, rows, CHANNEL_SCHEMA)


def create_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow so that later actions do not need Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def write_response_tables(
    output_dir: Path, views_by_date: dict[date, dict[str, dict[str, object]]]
) -> str:
    """Write the three API response tables from view counts keyed by date, playlist and video."""
    channel_rows = []
    playlist_rows = []
    video_rows = []

    def append_response(rows: list, day: date, items: list, *extra) -> None:
        rows.append((len(rows), day, noon(day), json.dumps({"items": items}), *extra))

    for day, playlists in views_by_date.items():
        for playlist, views in playlists.items():
            channel_item = {
                "snippet": {"title": f"Channel {playlist}"},
                "contentDetails": {"relatedPlaylists": {"uploads": playlist}},
                "statistics": {
                    "subscriberCount": "10",
                    "viewCount": "20",
                    "videoCount": str(len(views)),
                },
            }
            snippet = {"title": "t", "publishedAt": "2025-01-01T00:00:00Z"}
            video_items = [
                {
                    "id": video_id,
                    "snippet": snippet,
                    "statistics": {"viewCount": str(n)},
                }
                for video_id, n in views.items()
            ]
            append_response(channel_rows, day, [channel_item])
            append_response(
                playlist_rows,
                day,
                [{"contentDetails": {"videoId": video_id}} for video_id in views],
                playlist,
                1,
                None,
            )
            append_response(video_rows, day, video_items)
    return write_tables(
        output_dir,
        channel_responses=channel_rows,
        playlist_responses=playlist_rows,
        video_responses=video_rows,
    )


def write_video_csv(root: Path, key: str, *records: str) -> None:
    """Write the given records to a video CSV file at ``root / key``."""
    path = root / key
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "\n".join([",".join(VIDEOS.header), *records, ""]), encoding="utf-8"
    )
