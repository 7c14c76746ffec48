"""Input tables, stored as ``<name>.parquet`` files or folders in one data directory."""

from pyspark.sql import DataFrame, SparkSession

from viewledger.schemas import DATASETS
from viewledger.sources.catalog import (
    get_partition_columns,
    recover_partitions,
    create_scratch_database,
)
from viewledger.sources.folders import Folder


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the input table ``name``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load an input table by name."""
    return spark.read.parquet(table_path(data_dir, name))


def load_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw video history."""
    return load_table(spark, data_dir, "video_details")


def load_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw channel history."""
    return load_table(spark, data_dir, "channel_data")


def register_history_tables(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> str:
    """Register the channel and video history as external tables in ``database`` (default: a scratch database)."""
    database = database or create_scratch_database(spark, "history")
    for name in DATASETS:
        table = f"{database}.{name}"
        if not spark.catalog.tableExists(table):
            spark.catalog.createTable(
                table, Folder(spark, table_path(data_dir, name)).location, "parquet"
            )
        if get_partition_columns(spark, table):
            recover_partitions(spark, table)
    return database


def sql_over_views(spark: SparkSession, sql: str, **temp_views: DataFrame) -> DataFrame:
    """Register each DataFrame as a temp view named by its keyword and run ``sql``. The views last for the session."""
    for name, df in temp_views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
