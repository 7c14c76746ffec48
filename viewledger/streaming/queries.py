"""Predefined queries that run a streaming job over the tables in a data directory and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from viewledger.schemas import PLAYLIST_DAY_KEY
from viewledger.scratch import new_scratch_path
from viewledger.sources.catalog import read_table, new_scratch_table_name
from viewledger.streaming import pairing, uploads


def _scratch_table_and_checkpoint(spark: SparkSession, name: str) -> tuple[str, str]:
    return new_scratch_table_name(spark, name), new_scratch_path(spark, "checkpoint")
