"""Approximate aggregations using mergeable sketches, which scan the history once without shuffling video rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.functions.dates import week_start

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_distinct_videos(videos: DataFrame, precision: int = 15) -> DataFrame:
    """Count rows and estimate distinct videos at each ``grain``: playlist and week, playlist, week and total.

    One HyperLogLog sketch per playlist and week is merged into the coarser grains. With 2^``precision`` registers,
    the standard error is about 0.6 percent by default. Sketches of small groups stay compact and nearly exact.
    """
    # Hash the ids first because the sketch ignores empty strings.
    weekly_sketches = videos.groupBy(
        "playlist_id", week_start(F.col("inserted_date")).alias("week_start")
    ).agg(
        F.count("*").alias("rows"),
        F.hll_sketch_agg(F.xxhash64("video_id"), precision).alias("sketch"),
    )
    grain = F.get(
        F.lit(["playlist_week", "playlist", "week", "total"]),
        F.grouping_id().cast("int"),
    )
    return (
        weekly_sketches.cube("playlist_id", "week_start")
        .agg(
            grain.alias("grain"),
            F.sum("rows").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_videos"),
        )
        .select("grain", "playlist_id", "week_start", "row_count", "approx_videos")
    )


def approx_view_quantiles(videos: DataFrame, sketch_size: int = 8192) -> DataFrame:
    """Compute the exact count, min and max and the approximate p50, p90 and p99 of views in each snapshot.

    The KLL sketch stores values as 64-bit integers, so every estimate is an actual input value. The rank
    error is about 0.04 percent by default. Because the sketch samples, results for large snapshots vary
    between runs within that error.
    """
    summary = (
        videos.where(F.col("views").isNotNull())
        .groupBy("inserted_date")
        .agg(
            F.count("*").alias("value_count"),
            F.min("views").alias("min_views"),
            F.max("views").alias("max_views"),
            F.kll_sketch_agg_bigint("views", sketch_size).alias("sketch"),
        )
    )
    estimates = {
        name: F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank))
        for name, rank in QUANTILES.items()
    }
    return summary.withColumns(estimates).drop("sketch")
