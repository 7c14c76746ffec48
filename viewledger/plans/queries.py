"""Predefined queries that run a daily pipeline job in scratch storage and return its output."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.defaults import AS_OF, CHARTED_CHANNELS
from viewledger.functions.counters import resolve_choice
from viewledger.operators.snapshots import get_high_water_mark, collect_snapshot_dates
from viewledger.operators.videos import cast_counters
from viewledger.plans import discovery, enrich
from viewledger.schemas import (
    CHANNELS,
    DATASETS,
    PLAYLIST_DAY_KEY,
    VIDEO_COUNTERS,
    VIDEO_DAY_KEY,
    VIDEOS,
)
from viewledger.scratch import materialize, new_scratch_path
from viewledger.session import many_folder_settings, session_settings
from viewledger.sources import catalog
from viewledger.sources.raw_csv import read_snapshots
from viewledger.sources.responses import Responses
from viewledger.sources.tables import (
    load_channels,
    load_table,
    load_videos,
    register_history_tables,
)


def raw_high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw table's latest date and the high-water mark that a full load would produce."""
    return get_high_water_mark(
        {name: load_table(spark, data_dir, name) for name in DATASETS},
        enrich.DEFAULT_MARK,
    )


def enrich_first_load(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Backfill the four enriched tables from the raw history, and return the video dimension."""
    target_db = catalog.create_scratch_database(spark, "enriched")
    enrich.load_enriched(
        spark, register_history_tables(spark, data_dir), target_db, as_of
    )
    dimension = catalog.read_table(spark, f"{target_db}.{enrich.DIMENSION_TABLE}")
    return dimension.select(*enrich.TABLE_SCHEMAS[enrich.DIMENSION_TABLE])


def video_daily_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily facts from crawled rows with mixed-type counters, alongside values from the long branch only."""
    crawled = load_table(spark, data_dir, "crawled_videos")
    long_only_columns = {
        f"{name}_long_only": resolve_choice(
            F.col(name), crawled.schema[name].dataType, "long"
        )
        for name in ("views", "favorite")
    }
    facts = cast_counters(crawled.withColumns(long_only_columns)).select(
        *VIDEO_DAY_KEY, *VIDEO_COUNTERS, *long_only_columns
    )
    return catalog.write_scratch_table(facts, enrich.FACT_TABLE, ["inserted_date"])


def _run_full_load(spark: SparkSession, data_dir: str, as_of: date) -> str:
    database = catalog.create_scratch_database(spark, "enriched")
    enrich.load_enriched(
        spark,
        register_history_tables(spark, data_dir),
        database,
        as_of,
        default_mark=date.min,
    )
    return database
