"""Tests for session settings and scratch storage."""

from types import SimpleNamespace

import pytest

from tests.comparison import collect_sorted_rows
from viewledger.scratch import materialize, with_size_stats, new_scratch_path
from viewledger.session import session_settings


def test_settings_are_restored_after_failure(spark):
    set_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.sources.partitionOverwriteMode"
    original_value = spark.conf.get(set_key)
    with pytest.raises(RuntimeError), session_settings(
        spark, {set_key: "77", unset_key: "dynamic"}
    ):
        assert spark.conf.get(set_key) == "77"
        raise RuntimeError
    assert (spark.conf.get(set_key), spark.conf.get(unset_key, None)) == (
        original_value,
        None,
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=sc, conf={"spark.checkpoint.dir": "hdfs:///scratch/"}
    )
    assert new_scratch_path(configured_session, "x").startswith("hdfs:///scratch/x-")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=sc, conf={}), "x")


def test_materialized_rows_are_read_from_files(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert materialized_df.inputFiles() and collect_sorted_rows(materialized_df) == [
        (0,),
        (1,),
        (2,),
    ]


@pytest.mark.parametrize(
    ("threshold", "written"), [("10m", False), ("100", True), ("-1", False)]
)
def test_summary_is_materialized_only_if_size_can_affect_join_strategy(
    spark, threshold, written
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        summary_df = with_size_stats(
            spark.range(1000).selectExpr("id > 5 AS large").distinct()
        )
    assert bool(summary_df.inputFiles()) == written
    assert collect_sorted_rows(summary_df) == [(False,), (True,)]
