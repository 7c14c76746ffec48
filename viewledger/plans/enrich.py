"""Incremental load of raw snapshots into the four enriched tables.

The only state is the *high-water mark*: the earlier of the latest dates in the channel table and the video
dimension. A load overwrites everything after it and advances it only with the final write, so a load that is
interrupted at any point can safely be rerun.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.operators.groups import distinct_values
from viewledger.operators.joins import join_skewed, upsert_rows
from viewledger.operators.snapshots import (
    is_after,
    is_on,
    latest_per_key,
    filter_after,
    collect_snapshot_dates,
)
from viewledger.operators.videos import build_video_daily_facts, build_video_dimension
from viewledger.plans.raw import RawLayer
from viewledger.plans.rollup import monthly_rollup
from viewledger.schemas import (
    CHANNELS,
    MONTHLY_TOTALS,
    PLAYLIST_DAY_KEY,
    VIDEO_COUNTERS,
)
from viewledger.scratch import fits_broadcast, materialize, materialize_if_large
from viewledger.session import session_settings
from viewledger.sources import catalog

log = logging.getLogger(__name__)

# The high-water mark for the initial load. Rows dated on or before it are never loaded.
DEFAULT_MARK = date(2020, 1, 1)

# The catalog names of the four enriched tables.
CHANNEL_TABLE = "channel_data"
DIMENSION_TABLE = "video_details"
FACT_TABLE = "video_details_dly"
MONTHLY_TABLE = "channel_data_mnthly"

TABLE_SCHEMAS = {
    CHANNEL_TABLE: {**CHANNELS.fields, "inserted_date": "date"},
    DIMENSION_TABLE: {
        "playlist_id": "string",
        "video_id": "string",
        "title": "string",
        "inserted_date": "date",
        "published_date": "date",
    },
    FACT_TABLE: {
        **dict.fromkeys(VIDEO_COUNTERS, "bigint"),
        "video_id": "string",
        "inserted_date": "date",
    },
    MONTHLY_TABLE: {
        "channel_name": "string",
        "playlist_id": "string",
        "published_month": "int",
        **dict.fromkeys(MONTHLY_TOTALS.values(), "bigint"),
    },
}

# Ids and titles are nearly unique within a date, so Parquet would build each file's dictionary only to discard it.
_NO_DICTIONARY_OPTIONS = {
    f"parquet.enable.dictionary#{name}": "false" for name in ("video_id", "title")
}


@dataclass(frozen=True)
class PartitionLayout:
    """Optional leading partition columns. They suit a few large channels; many channels produce small files."""

    dimension_by_playlist: bool = False
    monthly_by_channel: bool = False

    def partition_by(self, table: str) -> list[str]:
        """Return the partition columns of an enriched table."""
        if table == MONTHLY_TABLE:
            return (
                ["channel_name", "published_month"]
                if self.monthly_by_channel
                else ["published_month"]
            )
        if table == DIMENSION_TABLE and self.dimension_by_playlist:
            return ["playlist_id", "inserted_date"]
        return ["inserted_date"]


@dataclass(frozen=True)
class LoadResult:
    """The result of a load: dates after ``mark`` were overwritten, unless ``loaded`` is False (a no-op)."""

    mark: date
    loaded: bool


def register_enriched_tables(
    spark: SparkSession, database: str, layout: PartitionLayout = PartitionLayout()
) -> None:
    """Register any of the four enriched tables that are missing from the catalog."""
    for table, columns in TABLE_SCHEMAS.items():
        catalog.declare_table(
            spark, f"{database}.{table}", columns, layout.partition_by(table)
        )


def get_latest_loaded_date(
    spark: SparkSession, database: str, table: str
) -> date | None:
    """Return the latest date in a daily table, or None if the table is missing or empty."""
    return catalog.get_latest_partition_date(
        spark, f"{database}.{table}", calendar=f"{database}.{FACT_TABLE}"
    )


def read_high_water_mark(
    spark: SparkSession, database: str, default: date = DEFAULT_MARK
) -> date:
    """Return the date through which the enriched tables are complete."""
    return _compute_high_water_mark(_get_latest_dates(spark, database), default)


def build_daily_tables(
    videos_df: DataFrame, channels_df: DataFrame
) -> dict[str, DataFrame]:
    """Transform raw rows into the three daily tables, keyed by table name."""
    return {
        FACT_TABLE: build_video_daily_facts(videos_df),
        DIMENSION_TABLE: build_video_dimension(videos_df),
        CHANNEL_TABLE: channels_df,
    }


def load_enriched(
    spark: SparkSession,
    raw_database: str,
    target_database: str,
    as_of: date,
    *,
    archive_database: str | None = None,
    reload_from: date | None = None,
    redo: bool = False,
    default_mark: date = DEFAULT_MARK,
    layout: PartitionLayout = PartitionLayout(),
    on_written: Callable[[str], None] | None = None,
) -> LoadResult:
    """Load raw rows dated after the high-water mark, overwriting those dates. Do nothing if the mark is ``as_of``.

    Late-arriving files for dates that are already loaded are not picked up. Use ``reload_from`` to backfill them:
    exactly that date and all later ones are overwritten, regardless of the mark. With ``redo``, dates after the
    mark are loaded as usual, and previously loaded dates from ``as_of`` onward are reloaded.

    ``archive_database`` holds the older raw history, if it is stored separately. ``on_written`` is called
    with each table's name as soon as that table is written.
    """
    latest_dates = _get_latest_dates(spark, target_database)
    high_water_mark = _compute_high_water_mark(latest_dates, default_mark)
    if reload_from is not None:
        high_water_mark = reload_from - timedelta(days=1)
    elif redo:
        high_water_mark = min(high_water_mark, as_of - timedelta(days=1))
    elif high_water_mark == as_of:
        log.info("Nothing to load: %s is complete through %s", target_database, as_of)
        return LoadResult(high_water_mark, loaded=False)

    raw_layer = RawLayer(spark, raw_database, archive_database)
    register_enriched_tables(spark, target_database, layout)
    with catalog.partition_write_settings(spark):
        videos_df, channels_df = raw_layer.read(
            is_after(high_water_mark), keep_rejects=True
        )
        # For a large increment, a single summary provides both each playlist's latest date and the output file layout.
        placement_df = (
            None
            if fits_broadcast(videos_df)
            else materialize(
                catalog.placement(videos_df, PLAYLIST_DAY_KEY), "placement"
            )
        )
        monthly_df = monthly_rollup(
            latest_per_key(videos_df, ["playlist_id"], dated_by=placement_df),
            channels_df,
        )
        if high_water_mark > default_mark:
            monthly_df = materialize_if_large(monthly_df)
            monthly_df = upsert_rows(
                rebuild_monthly_as_of(
                    raw_layer, target_database, high_water_mark, monthly_df
                ),
                monthly_df,
                ["playlist_id"],
            )
        outputs = {
            **build_daily_tables(videos_df, channels_df),
            MONTHLY_TABLE: monthly_df,
        }

        # The table that is furthest behind determines the high-water mark, so it is written last.
        mark_tables = sorted(
            latest_dates,
            key=lambda table: latest_dates[table] or date.min,
            reverse=True,
        )
        for table in (FACT_TABLE, MONTHLY_TABLE, *mark_tables):
            _write_table(
                outputs[table],
                target_database,
                table,
                layout,
                high_water_mark,
                None if table == CHANNEL_TABLE else placement_df,
            )
            if on_written:
                on_written(table)
    return LoadResult(high_water_mark, loaded=True)


def rebuild_monthly_as_of(
    raw_layer: RawLayer,
    database: str,
    as_of: date,
    superseded_df: DataFrame | None = None,
) -> DataFrame:
    """Return the monthly table rolled back to ``as_of``, excluding later snapshots.

    Only playlists with later snapshots are re-aggregated, from the raw rows of their last loaded date on or before
    ``as_of``. Those in ``superseded_df`` are left for the caller to replace. An empty table is fully rebuilt.
    """
    stored_df = catalog.read_table(raw_layer.spark, f"{database}.{MONTHLY_TABLE}")
    dimension_df = catalog.read_table(raw_layer.spark, f"{database}.{DIMENSION_TABLE}")
    affected_df = (
        dimension_df if stored_df.isEmpty() else filter_after(dimension_df, as_of)
    )
    if affected_df.isEmpty():
        return stored_df
    stale_keys_df = distinct_values(affected_df, ["playlist_id"])
    stale_keys_df = materialize(
        (
            stale_keys_df
            if superseded_df is None
            else stale_keys_df.subtract(superseded_df.select("playlist_id"))
        ),
        "playlists",
    )
    if stale_keys_df.isEmpty():
        return stored_df

    last_date = F.max("inserted_date").alias("inserted_date")
    last_loaded_df = (
        dimension_df.where(~is_after(as_of)).groupBy("playlist_id").agg(last_date)
    )
    rebuild_keys_df = materialize(
        last_loaded_df.join(stale_keys_df, "playlist_id"), "playlist-days"
    )
    videos_df, channels_df = raw_layer.read(
        is_on(collect_snapshot_dates(rebuild_keys_df))
    )
    recomputed_df = monthly_rollup(
        join_skewed(videos_df, rebuild_keys_df, PLAYLIST_DAY_KEY, "left_semi"),
        channels_df,
    )
    return join_skewed(
        stored_df, stale_keys_df, ["playlist_id"], "left_anti"
    ).unionByName(recomputed_df)


def _get_latest_dates(spark: SparkSession, database: str) -> dict[str, date | None]:
    return {
        table: get_latest_loaded_date(spark, database, table)
        for table in (DIMENSION_TABLE, CHANNEL_TABLE)
    }


def _compute_high_water_mark(
    latest_dates: dict[str, date | None], default: date
) -> date:
    return default if None in latest_dates.values() else min(latest_dates.values())


def _write_table(
    df: DataFrame,
    database: str,
    table: str,
    layout: PartitionLayout,
    high_water_mark: date,
    placement_df: DataFrame | None,
) -> None:
    qualified_name = f"{database}.{table}"
    partition_by = layout.partition_by(table)
    if table == MONTHLY_TABLE:
        catalog.replace_all_partitions(df, qualified_name, partition_by)
        log.info("Replaced %s", qualified_name)
    else:
        no_dictionary_encoding = session_settings(
            df.sparkSession, _NO_DICTIONARY_OPTIONS
        )
        with catalog.large_files(
            df, partition_by, placement_df
        ) as rebalance, no_dictionary_encoding:
            catalog.replace_partitions(
                df,
                qualified_name,
                partition_by,
                scope=is_after(high_water_mark),
                rebalance=rebalance,
            )
        log.info("Replaced the dates after %s in %s", high_water_mark, qualified_name)
