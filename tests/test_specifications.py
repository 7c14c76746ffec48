"""Tests for the built-in queries against their reference SQL specifications."""

import pytest
from viewledger.registry import discover_queries

QUERIES = discover_queries()
APPROXIMATE_QUERIES = {
    "approx_distinct_videos",
    "approx_view_quantiles",
    "estimate_hidden_likes",
    "playlist_segments",
    "predict_week_views",
    "title_topics",
}

# Each case is a data directory and a broadcast threshold. A threshold of zero treats every table as large,
# which exercises the code paths used on a cluster: materialized intermediate results and salted joins.
CASES = {
    "sample": ("sample_dir", "10m"),
    "awkward_as_if_large": ("awkward_dir", "0"),
    "empty": ("empty_dir", "10m"),
}


@pytest.mark.parametrize("name", sorted(APPROXIMATE_QUERIES))
def test_approximate_query_returns_no_rows_for_empty_input(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
