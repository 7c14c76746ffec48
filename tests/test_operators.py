"""Tests that compare operators with brute-force reference implementations in plain Python."""

import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.comparison import sort_rows, collect_sorted_rows
from tests.rows import create_df, jan
from viewledger.operators import graphs, groups, joins, ordered, snapshots
from viewledger.session import session_settings


@pytest.fixture(scope="module")
def values():
    rng = random.Random(0)
    candidates = [None, -(2**63), 2**63 - 1, *range(-20, 40)]
    return [
        (rng.choice(["a", "a", "b", None]), rng.choice(candidates)) for _ in range(300)
    ] + [("unknown", None)] * 2


def dense_rank(values, key, value):
    distinct_values = {
        other for group, other in values if group == key and other is not None
    }
    return 1 + sum(value is None or other > value for other in distinct_values)


@pytest.mark.parametrize("block_width", [1, 7, 1024])
def test_rank_is_independent_of_block_width(spark, values, block_width):
    ranked_df = ordered.rank_within_group(
        create_df(spark, values, "k string, v bigint"),
        ["k"],
        "v",
        block_width=block_width,
    )
    assert collect_sorted_rows(ranked_df) == sort_rows(
        (key, value, dense_rank(values, key, value)) for key, value in values
    )


@pytest.mark.parametrize("k", [1, 3])
def test_top_per_group_keeps_ties_and_all_null_groups(spark, values, k):
    ranked_rows = [
        (key, value, dense_rank(values, key, value)) for key, value in values
    ]
    top_df = groups.top_per_group(
        create_df(spark, values, "k string, v bigint"), ["k"], "v", k
    )
    assert collect_sorted_rows(top_df) == sort_rows(
        row for row in ranked_rows if row[2] <= k
    )


def test_median_is_exact_for_odd_and_even_group_sizes(spark):
    rng = random.Random(1)
    samples = {size: rng.choices(range(-5, 9), k=size) for size in range(1, 30)}
    rows = [
        (size, value) for size, sample in samples.items() for value in [*sample, None]
    ]
    medians_df = ordered.median_by_group(
        create_df(spark, rows, "k int, v bigint"), ["k"], "v", block_width=3
    )
    assert dict(medians_df.collect()) == {
        size: statistics.median(sample) for size, sample in samples.items()
    }


def test_running_totals_accumulate_across_blocks(spark):
    df = create_df(spark, [(i * 3, i) for i in range(20)], "place int, weight int")
    totals_df = ordered.with_running_totals(
        df, [], "place", {"load": F.col("weight")}, block_width=10
    )
    assert collect_sorted_rows(totals_df) == [
        (i * 3, i, sum(range(i)), 190) for i in range(20)
    ]


def test_batches_are_full_except_for_the_last(spark):
    sizes = (1, 50, 51, 101)
    rows = [(size, n * 997, f"id{n}") for size in sizes for n in range(size)]
    ids_df = create_df(spark, rows, "k int, entry int, id string")
    batches_df = ordered.batch_ids(
        ordered.with_row_number(ids_df, ["k"], "entry"), ["k"], "id"
    )
    assert collect_sorted_rows(batches_df) == [
        (
            size,
            start // 50 + 1,
            ",".join(f"id{n}" for n in range(size)[start : start + 50]),
            min(50, size - start),
        )
        for size in sizes
        for start in range(0, size, 50)
    ]


def test_above_group_average_is_exact_beyond_double_precision(spark):
    base = 2**62
    df = create_df(
        spark,
        [("a", base), ("a", base + 1), ("a", base + 2), (None, 1), (None, 9)],
        "k string, v bigint",
    )
    assert collect_sorted_rows(
        groups.above_group_average(df, ["k"], "v"), "k", "v"
    ) == [("a", base + 2)]


def test_share_labels_round_half_to_even(spark):
    shares_df = groups.with_share_of_total(
        create_df(spark, [(125,), (65,), (10,), (None,)], "v bigint"), "v"
    )
    assert collect_sorted_rows(shares_df) == [
        (None, None, None),
        (10, 5.0, 5),
        (65, 32.5, 32),
        (125, 62.5, 62),
    ]
    assert collect_sorted_rows(
        groups.with_share_of_total(create_df(spark, [(0,)], "v bigint"), "v")
    ) == [(0, None, None)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    skewed_df = spark.range(0, 3000, 1, 7).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN NULL ELSE id END AS k"
    )
    lookup_df = create_df(
        spark,
        [(1, "hot"), (1, "twice"), (None, "null"), (5, "cold"), (6, "unused")],
        "k int, name string",
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        salted_rows = collect_sorted_rows(
            joins.join_skewed(skewed_df, lookup_df, ["k"], how)
        )
    assert salted_rows == collect_sorted_rows(
        skewed_df.join(lookup_df, skewed_df.k.eqNullSafe(lookup_df.k), how).drop(
            lookup_df.k
        )
    )


def test_as_of_join_ignores_future_rows_and_does_not_skip_nulls(spark):
    history_rows = [("a", jan(2), "old"), ("a", jan(4), None), ("b", jan(1), "b")]
    history_df = create_df(spark, history_rows, "k string, day date, name string")
    df = create_df(
        spark, [("a", jan(day)) for day in (1, 2, 3, 3, 9)], "k string, day date"
    )
    assert collect_sorted_rows(
        joins.join_as_of(df, history_df, ["k"], "day"), "day", "name"
    ) == [
        (jan(1), None),
        (jan(2), "old"),
        (jan(3), "old"),
        (jan(3), "old"),
        (jan(9), None),
    ]


def test_repeat_rows_distributes_large_counts_across_partitions(spark):
    repeat_counts = {"none": 0, "one": 1, "chunk": 10_000, "many": 75_001}
    repeated_df = joins.repeat_rows(
        create_df(spark, repeat_counts.items(), "k string, n bigint"), F.col("n")
    )
    partition_counts = (
        repeated_df.groupBy("k", F.spark_partition_id()).count().collect()
    )
    assert {
        key: sum(n for k, _, n in partition_counts if k == key) for key in repeat_counts
    } == repeat_counts
    assert max(n for *_, n in partition_counts) <= 30_000


def test_latest_per_key_keeps_keys_missing_from_latest_snapshot(spark):
    df = create_df(
        spark,
        [("a", jan(1)), ("a", jan(2)), ("a", jan(2)), (None, jan(1))],
        "k string, inserted_date date",
    )
    assert collect_sorted_rows(snapshots.get_latest_snapshot(df)) == [("a", jan(2))] * 2
    assert collect_sorted_rows(snapshots.latest_per_key(df, ["k"])) == [
        (None, jan(1)),
        ("a", jan(2)),
        ("a", jan(2)),
    ]


def test_follow_links_handles_long_chains_cycles_and_dangling_links(spark):
    rng = random.Random(2)
    walks = [
        {node: rng.choice([*range(14), None]) for node in range(12)} for _ in range(30)
    ]
    walks += [
        {node: node + 1 for node in range(length)} for length in (1, 2, 64, 65, 200)
    ]
    walks += [{node: (node + 1) % 37 for node in range(37)}, {1: 2, 2: None}]
    expected = []
    for walk_id, successors in enumerate(walks):
        node, visited = 0, []
        while node in successors and node not in visited:
            expected.append(
                (
                    walk_id,
                    len(visited) + 1,
                    node,
                    sum(prior_node + 1 for prior_node in visited),
                )
            )
            visited.append(node)
            node = successors[node]

    rows = [
        (walk_id, node, successor, node + 1)
        for walk_id, successors in enumerate(walks)
        for node, successor in successors.items()
    ]
    links_df = create_df(spark, rows, "walk int, node int, successor int, weight int")
    visited_df = graphs.follow_links(links_df, ["walk"], start=F.col("node") == 0)
    assert (
        collect_sorted_rows(visited_df, "walk", "step", "node", "weight_before")
        == expected
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((299, leaf) for leaf in range(200, 299)),
        (900, 900),
    ]
    edges += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(120)]
    labels = {node: node for edge in edges for node in edge}
    while any(labels[src] != labels[dst] for src, dst in edges):
        for src, dst in edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])

    components_df = graphs.connected_components(
        create_df(spark, edges, "a int, b int"), "a", "b"
    )
    assert Counter(components_df.collect()) == Counter(
        (node, root) for node, root in labels.items() if node != root
    )
