"""Small synthetic input tables covering ties, nulls, duplicates and malformed records."""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from viewledger.schemas import CHANNELS, VIDEOS

_TEXT = pa.string()
_LONG = pa.int64()
_DOUBLE = pa.float64()
_DAY = pa.date32()
_TIME = pa.timestamp("us")
_CHOICE_TYPE = pa.struct({"long": _LONG, "double": _DOUBLE, "string": _TEXT})
_PARTITION_FIELDS = {"playlist_id": _TEXT, "inserted_date": _DAY}
_RESPONSE_FIELDS = {
    "response_id": _LONG,
    "inserted_date": _DAY,
    "fetched_at": _TIME,
    "body": _TEXT,
}

SCHEMAS = {
    "video_details": {
        **{"video_id": _TEXT, "title": _TEXT, "published_date": _DAY},
        **{
            "views": _LONG,
            "likes": _LONG,
            "favorite": _LONG,
            "comments": _LONG,
            **_PARTITION_FIELDS,
            "landed_at": _TIME,
        },
    },
    "channel_data": {
        **{"channel_name": _TEXT, "subscriber": _LONG, "views": _LONG, "videos": _LONG},
        **{**_PARTITION_FIELDS, "landed_at": _TIME},
    },
    "crawled_videos": {
        **{"video_id": _TEXT, "published_date": _DAY},
        **{
            "views": _CHOICE_TYPE,
            "likes": _DOUBLE,
            "favorite": _CHOICE_TYPE,
            "comments": _DOUBLE,
            **_PARTITION_FIELDS,
        },
    },
    "snapshot_files": {
        "file_id": _LONG,
        "object_key": _TEXT,
        "landed_at": _TIME,
        "content": _TEXT,
    },
    "channel_responses": _RESPONSE_FIELDS,
    "playlist_responses": {
        **_RESPONSE_FIELDS,
        "playlist_id": _TEXT,
        "page_no": pa.int32(),
        "page_token": _TEXT,
    },
    "video_responses": _RESPONSE_FIELDS,
    "tracked_channels": {"entry_id": _LONG, "channel_id": _TEXT},
    "file_notifications": {
        "notification_id": _LONG,
        "received_at": _TIME,
        "body": _TEXT,
    },
    "employees": {"emp_id": _LONG, "dept": _TEXT, "salary": pa.decimal128(12, 2)},
}

PLAYLISTS = ["007", "7", "PA", "pa", "P A+", "P%41", "P:x=y"]
# The last two IDs sort differently by code point than by UTF-16 code unit.
VIDEO_IDS = [*(f"v{i}" for i in range(14)), "V1", "v1 ", "ﬀ", "𝒳"]
NAMES = [
    "Orvanti Daily",
    "orvanti daily",
    "Quelbrin News",
    ' a/b: 5% = "c", ',
    "ﬀ",
    "𝒳",
    "",
    None,
]
TITLES = [
    "plain",
    " padded ",
    'say "hi", twice',
    "two\nlines",
    "cr\r\nlf",
    "back\\",
    "#a#B #a",
    "#Тег_1!",
    "",
    None,
]
COUNTS = [None, -3, 0, 0, 5, 5, 999, 1000, 1200, 20_000, 2_000_000, 5_000_000_000]
VALID_COUNTS = ["0", "12", "12.0", " 7 ", "-4", "1e+16", "1200e-2", "9007199254740993"]
INVALID_COUNTS = ["12.5", "1,204", "NaN", "-", " ", "9223372036854775808", "12.0000001"]
INVALID_BODIES = [
    None,
    "",
    "<html>",
    '{"error":{"code":403}}',
    '{"items":{}}',
    '{"items":[]} x',
    '[{"items":[{}]}]',
]
RUN_DATES = [
    date(2019, 12, 31),
    date(2020, 1, 1),
    date(2020, 1, 2),
    date(2024, 12, 30),
    date(2025, 1, 3),
]
RUN_DATES += [
    date(2025, 1, day)
    for day in (4, 15, 16, 17, 18, 21, 22, 23, 24, 25, 26, 28, 30, 31, 31)
]
FETCH_DATES = [date(2025, 2, 3), date(2025, 2, 4)]
PUBLISHED_DATES = [
    None,
    date(2023, 2, 10),
    date(2024, 1, 31),
    date(2024, 2, 28),
    date(2024, 2, 29),
    date(2024, 3, 1),
]
PUBLISHED_DATES += [date(2025, 1, 24), date(2025, 1, 31), date(2025, 2, 1)]


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    """Generate edge-case rows for every input table and write them to ``data_dir``."""
    generator = _RowGenerator(seed)
    return write_tables(
        data_dir, **{name: getattr(generator, name)() for name in SCHEMAS}
    )


def write_empty_tables(data_dir: Path) -> str:
    """Write every input table with its schema and no rows."""
    return write_tables(data_dir, **dict.fromkeys(SCHEMAS, ()))


def write_tables(data_dir: Path, **tables) -> str:
    """Write the given tables as Parquet. Rows are tuples in schema column order."""
    data_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        records = [dict(zip(SCHEMAS[name], row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(SCHEMAS[name])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


class _RowGenerator(random.Random):
    """Generates random rows from low-cardinality value sets to force ties, duplicates and key collisions."""

    def often(
        self, common_values: list, rare_values: list, rare_probability: float = 0.15
    ):
        return self.choice(
            rare_values if self.random() < rare_probability else common_values
        )

    def landing(self, run_date: date) -> datetime:
        return datetime(run_date.year, run_date.month, run_date.day) + timedelta(
            hours=self.often([0, 0, 6, 7], [24, 25, 31, 150])
        )

    def repeated(self, rows: list) -> list:
        return rows + self.sample(rows, len(rows) // 8)

    def video_details(self) -> list:
        rows = []
        for video_id in VIDEO_IDS:
            default_playlist = self.choice(PLAYLISTS[1:])
            title = self.choice(TITLES)
            published = self.choice(PUBLISHED_DATES)
            views = 0
            for run_date in RUN_DATES[
                self.often([0], [8], 0.3) : self.often([None], [-4], 0.3)
            ]:
                views += self.often([0, 20, 20, 30], [100, 150, 12_000])
                playlist = self.often([default_playlist], PLAYLISTS[1:], 0.02)
                if self.random() < 0.9 and not (
                    playlist == "pa" and run_date > date(2025, 1, 21)
                ):
                    metadata = (
                        self.often([title], TITLES),
                        self.often([published], PUBLISHED_DATES, 0.05),
                    )
                    counters = (self.often([views], COUNTS), *self.choices(COUNTS, k=3))
                    rows.append(
                        (
                            video_id,
                            *metadata,
                            *counters,
                            playlist,
                            run_date,
                            self.landing(run_date),
                        )
                    )
        latest_date = RUN_DATES[-1]
        for i, title in enumerate(TITLES * 2):
            ingestion_fields = (
                self.choice(PLAYLISTS[1:3]),
                latest_date,
                self.landing(latest_date),
            )
            rows.append(
                (
                    f"new{i}",
                    title,
                    self.choice(PUBLISHED_DATES),
                    *self.choices(COUNTS, k=4),
                    *ingestion_fields,
                )
            )
        return self.repeated(rows)

    def channel_data(self) -> list:
        rows = []
        for playlist, name in zip(PLAYLISTS[:-1], NAMES[-1:] + NAMES):
            for run_date in self.choices(RUN_DATES, k=28):
                rows.append(
                    (
                        self.often([name], NAMES),
                        *self.choices(COUNTS, k=3),
                        playlist,
                        run_date,
                        self.landing(run_date),
                    )
                )
        return self.repeated(rows)

    def crawled_videos(self) -> list:
        doubles = [
            None,
            3.0,
            -0.0,
            2.5,
            float("nan"),
            float("inf"),
            1e30,
            2.0**63,
            2.0**62,
        ]

        def make_choice_struct() -> dict | None:
            text = self.choice([None, *VALID_COUNTS, *INVALID_COUNTS])
            branches = {
                "long": self.often([None], COUNTS),
                "double": self.choice(doubles),
                "string": text,
            }
            return self.often([branches], [None])

        return [
            (
                video_id,
                None,
                make_choice_struct(),
                self.choice(doubles),
                make_choice_struct(),
                self.choice(doubles),
                "007",
                fetch_date,
            )
            for video_id in VIDEO_IDS
            for fetch_date in FETCH_DATES * 2
        ]

    def object_key(self) -> str:
        playlist = self.choice(PLAYLISTS)
        filename = self.often(["a.csv"], ["b.csv", "_c.csv", "a.csv.tmp", ".csv"], 0.4)
        date_partition = "inserted_date=" + self.often(
            ["2025-01-30", "2025-02-01"], ["2025-02-30", "2025-2-1"], 0.1
        )
        video_key = f"video_details/playlist_id={playlist}/{date_partition}/{filename}"
        invalid_keys = [
            f"tmp/{video_key}",
            video_key.capitalize(),
            f"video_details/{playlist}/{date_partition}/{filename}",
            "video_details",
            filename,
        ]
        return self.often(
            [video_key, video_key, f"channel_data/{date_partition}/{filename}"],
            invalid_keys,
        )

    def csv_record(self, is_channel: bool) -> list:
        counts = [
            self.often([*VALID_COUNTS[:5], ""], VALID_COUNTS + INVALID_COUNTS)
            for _ in range(4)
        ]
        if is_channel:
            fields = [self.choice(NAMES), *counts[:3], self.often(PLAYLISTS, [""])]
        else:
            published = self.often(
                PUBLISHED_DATES, ["soon", "2025-02-30", "2025-1-1", " 2025-01-01"]
            )
            fields = [
                self.often(VIDEO_IDS, [""], 0.05),
                self.choice(TITLES),
                published,
                *counts,
            ]
        return self.often([fields], [fields[:2], [*fields, ""], []])

    def snapshot_files(self) -> list:
        rows = []
        for file_id in range(60):
            key, buffer = self.object_key(), io.StringIO()
            dataset = CHANNELS if key.startswith(CHANNELS.name) else VIDEOS
            records = [
                self.csv_record(dataset is CHANNELS) for _ in range(self.randrange(7))
            ]
            csv.writer(buffer, lineterminator=self.choice(["\n", "\r\n"])).writerows(
                [dataset.header, *records]
            )
            text = buffer.getvalue()
            rows.append(
                (
                    file_id,
                    key,
                    datetime(2025, 2, 1),
                    self.often([text], ["", text.rstrip("\r\n")]),
                )
            )
        return rows

    def thinned(self, value):
        """Randomly drop fields or set them to null, recursing into nested dicts."""
        if not isinstance(value, dict):
            return value
        retained_keys = [key for key in value if self.random() > 0.03]
        return {
            key: self.often([self.thinned(value[key])], [None], 0.02)
            for key in retained_keys
        }

    def body(self, array_field: str, elements: list, **extra_fields) -> str | None:
        elements = [
            self.often([self.thinned(element)], [None, 5, "text", []], 0.04)
            for element in elements
        ]
        text = json.dumps(
            {array_field: elements, **extra_fields},
            indent=self.choice([None, 1]),
            ensure_ascii=self.random() < 0.5,
        )
        return self.often(
            [text],
            [
                *INVALID_BODIES,
                text[:-1],
                text[: len(text) // 2],
                text.replace(": ", ": oops", 2),
            ],
        )

    def responses(self, count: int, make_item, **field_factories) -> list:
        return [
            (
                response_id,
                self.choice(FETCH_DATES),
                datetime(2025, 2, 4),
                self.body(
                    "items",
                    [make_item() for _ in range(self.randrange(6))],
                    **{k: v() for k, v in field_factories.items()},
                ),
            )
            for response_id in self.sample(range(1000), count)
        ]

    def statistics(self, *metrics: str) -> dict:
        return {
            f"{metric}Count": self.often(VALID_COUNTS, [*INVALID_COUNTS, ""], 0.05)
            for metric in metrics
        }

    def channel_responses(self) -> list:
        def make_item() -> dict:
            return {
                "id": self.choice(["c1", "c2", "C2", "c3"]),
                "snippet": {"title": self.choice(NAMES)},
                "contentDetails": {
                    "relatedPlaylists": {
                        "uploads": self.choice([*PLAYLISTS[:3], *PLAYLISTS[4:], ""])
                    }
                },
                "statistics": self.statistics("subscriber", "view", "video"),
            }

        return self.responses(24, make_item)

    def playlist_responses(self) -> list:
        page_tokens = [None, "t2", "T2", "", "t5"]
        pages = self.responses(
            110,
            lambda: {
                "contentDetails": {
                    "videoId": self.often(VIDEO_IDS, ["", "never returned"])
                }
            },
            nextPageToken=lambda: self.often(page_tokens, ["leads nowhere"]),
        )
        page_indices = self.choices(range(5), k=len(pages))
        return [
            (
                *page,
                self.choice(PLAYLISTS),
                page_index + 1,
                self.often([page_tokens[page_index]], page_tokens),
            )
            for page, page_index in zip(pages, page_indices)
        ]

    def video_responses(self) -> list:
        def make_item() -> dict:
            timestamps = ["2024-08-31T23:30:00Z", "2024-09-01T00:30:00.5+08:00"]
            published = self.often(timestamps, ["2025-02-30T00:00:00Z", ""])
            return {
                "id": self.often(VIDEO_IDS, [""], 0.05),
                "snippet": {"title": self.choice(TITLES), "publishedAt": published},
                "statistics": self.statistics("view", "like", "favorite", "comment"),
            }

        return self.responses(45, make_item)

    def tracked_channels(self) -> list:
        entry_ids = self.sample(range(-3000, 9000), 140)
        return [
            (entry_id, self.choice(["c1", "c2", "C1", "gone", None]))
            for entry_id in entry_ids
        ]

    def file_notifications(self) -> list:
        def make_record() -> dict:
            key = self.object_key()
            timestamps = [
                "2025-03-09T02:30:00Z",
                "2025-03-09T10:59:59.9+08:00",
                "2025-03-09T03:00:00Z",
            ]
            return {
                "eventTime": self.often(
                    timestamps, ["2025-03-09", "2025-02-30T00:00:00Z", "now"]
                ),
                "s3": {
                    "object": {
                        "key": self.choice([key, key.replace("=", "%3D")]),
                        "size": self.choice(COUNTS[2:]),
                    }
                },
            }

        # Timestamps span New York's spring DST gap and fall on exact five-minute boundaries.
        start = datetime(2025, 3, 9, 1, 30)
        messages = [
            (
                start + timedelta(minutes=5 * self.randrange(50)),
                self.body("Records", [make_record() for _ in range(size)]),
            )
            for size in self.choices([0, 1, 1, 3], k=60)
        ]
        return [
            (notification_id, *message)
            for notification_id, message in enumerate(self.repeated(messages))
        ]

    def employees(self) -> list:
        salaries = [
            None,
            Decimal("0.10"),
            Decimal("0.20"),
            Decimal("0.30"),
            Decimal("5000"),
            Decimal("9999999999.99"),
        ]
        departments = ["Sales", "sales", "Sales ", 'R, "D"', "two\nlines", "", None]
        random_rows = [
            (
                self.choice([None, 1, 2, 3]),
                self.choice(departments),
                self.choice(salaries),
            )
            for _ in range(60)
        ]
        mean_boundary_rows = [(9, "Even", salary) for salary in salaries[1:4]]
        return [
            *random_rows,
            *mean_boundary_rows,
            (8, "Alone", salaries[4]),
            (7, "Unpaid", None),
            (None, None, None),
        ]
