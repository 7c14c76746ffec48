"""Snapshot table schemas and the directory layout of the raw CSV datasets.

A channel is identified by its uploads ``playlist_id``. ``inserted_date`` is the date on which a row was
observed. Counters are lifetime totals: they can be summed across videos, but never across dates.
"""

from collections.abc import Mapping
from dataclasses import dataclass

PLAYLIST_DAY_KEY = ("playlist_id", "inserted_date")
VIDEO_DAY_KEY = ("video_id", "inserted_date")
PLAYLIST_VIDEO_KEY = ("playlist_id", "video_id")

VIDEO_COUNTERS = ("views", "likes", "favorite", "comments")

# Maps each video counter to the column that holds its sum in the monthly table.
MONTHLY_TOTALS = {
    "views": "totalviews",
    "likes": "totallikes",
    "favorite": "totalfavorite",
    "comments": "totalcomments",
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format a mapping of column names to types as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


@dataclass(frozen=True)
class Dataset:
    """A raw dataset: CSV files in ``key=value`` partitions under a directory named after the dataset.

    ``fields`` are the typed columns stored in each file, ``header`` lists their names in the CSV header, and
    ``identifier`` is the field required in every record. The ``partition_by`` columns appear
    only in the path.
    """

    name: str
    fields: Mapping[str, str]
    header: tuple[str, ...]
    identifier: str
    partition_by: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        """The field names, followed by the partition columns."""
        return [*self.fields, *self.partition_by]


# The two raw datasets, with their required directory names and CSV headers.
CHANNELS = Dataset(
    name="channel_data",
    fields={
        "channel_name": "string",
        "subscriber": "bigint",
        "views": "bigint",
        "videos": "bigint",
        "playlist_id": "string",
    },
    header=("Channel_name", "Subscriber", "Views", "Videos", "Playlist_id"),
    identifier="playlist_id",
    partition_by=("inserted_date",),
)

VIDEOS = Dataset(
    name="video_details",
    fields={
        "video_id": "string",
        "title": "string",
        "published_date": "date",
        **dict.fromkeys(VIDEO_COUNTERS, "bigint"),
    },
    header=(
        "Video_Id",
        "Title",
        "Published_date",
        "Views",
        "Likes",
        "Favorite",
        "Comments",
    ),
    identifier="video_id",
    partition_by=PLAYLIST_DAY_KEY,
)

DATASETS = {dataset.name: dataset for dataset in (CHANNELS, VIDEOS)}
