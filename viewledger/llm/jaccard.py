"""An exact Jaccard self-join on word shingles, using T-occurrence search over a sharded inverted index.

1. Identical texts are deduplicated, and corpus-wide term frequencies select each document's rarest shared terms.
2. Documents with such terms are assigned to bounded-size partitions (*cells*), co-located with their likely matches.
   A task builds a cell's inverted lists and runs DivideSkip for each document in it.
3. Each document is then used as a query against every other cell that indexes one of its terms.

A search skips documents already known to be in the query's group. The largest group for a term issues no cross-cell
queries for it, since the other groups query its cells. The cost of a near-duplicate cluster is therefore linear in
its size, and its pairs are never enumerated. Only clusters that are similar but below the threshold are quadratic.
"""

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.llm.corpus import join_to_corpus, select_clean_texts, exclude_documents
from viewledger.llm.divide_skip import InvertedLists, SizeAndParityFilter
from viewledger.llm.shingles import select_prefix_terms, compute_shingle_sets
from viewledger.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_groups,
    get_shuffle_partitions,
    slice_batches,
    small_batch_settings,
)
from viewledger.operators.graphs import connected_components
from viewledger.operators.joins import join_skewed
from viewledger.scratch import materialize

CELL_SIZE = 400
# A document counts as one unit of cell size, plus one unit per this many shingles.
_SHINGLES_PER_SIZE_UNIT = 1000
# A cluster's cells are connected by replicating its centre and about this many hash-sampled members to each cell.
_NUM_PIVOTS = 8


def near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    count_links: bool = False,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles have a Jaccard similarity of ``percent`` or more.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the connected component. Words are
    split on ASCII whitespace, and A to Z are lowercased. Shingles are compared by 64-bit hashes. A null, empty or
    blank text has no shingles and no links. Rows with a null id are dropped, and rows with the same id count once.

    ``count_links`` adds ``n_links``, the number of other documents that each is linked to. This requires comparing
    every pair of distinct, similar texts, so the cost is quadratic in cluster size.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be at least 1, and percent from 1 to 100")
    corpus = select_clean_texts(docs)
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    digests = materialize(
        corpus.select("doc_id", digest, F.octet_length("text").alias("bytes")),
        "digests",
    )
    duplicates = materialize(_find_exact_duplicates(digests), "copies")
    originals = join_to_corpus(corpus, duplicates.select("doc_id"), "left_anti")
    text_bytes = digests.agg(F.sum("bytes")).first()[0] or 0
    duplicate_counts = duplicates.groupBy(F.col("original").alias("doc_id")).agg(
        F.count("*").alias("twins")
    )
    with small_batch_settings(docs.sparkSession):
        prefix_terms = materialize(
            select_prefix_terms(originals, text_bytes, width, percent), "terms"
        )
        residents = _assign_cells(
            corpus, prefix_terms, duplicate_counts, width, cell_size
        )

    search = partial(_search_cells, percent=percent, count_links=count_links)
    local_edges = search(
        _build_intra_cell_assignments(residents, with_pivots=not count_links)
    )
    probes = _plan_visits(residents, local_edges, everywhere=count_links)
    edges = local_edges.unionByName(
        search(_build_cross_cell_assignments(residents, local_edges, probes, cell_size))
    )

    components = connected_components(edges, "doc_id", "label").withColumnRenamed(
        "node", "doc_id"
    )
    results = prefix_terms.select("doc_id", "n_shingles").join(
        components, "doc_id", "left"
    )
    if count_links:
        links = (
            edges.select("doc_id", "links")
            .union(duplicate_counts)
            .groupBy("doc_id")
            .agg(F.sum("links").alias("links"))
        )
        results = results.join(links, "doc_id", "left")
    return _propagate_to_duplicates(results, duplicates)


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the document with the smallest id in each group, with all its columns. Texts without words are all kept."""
    groups = near_duplicate_groups(docs, width, percent)
    return exclude_documents(
        docs, groups.where(F.col("doc_id") != F.col("component_id"))
    )


def _find_exact_duplicates(digests: DataFrame) -> DataFrame:
    """Return each exact duplicate with its ``original``, the smallest id that has the same text."""
    originals = digests.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("copies")
    )
    joined = join_skewed(
        digests, originals.where(F.col("copies") > 1), ["digest"], spread_by=["doc_id"]
    )
    return joined.where(F.col("doc_id") != F.col("original")).select(
        "doc_id", "original"
    )


def _propagate_to_duplicates(results: DataFrame, duplicates: DataFrame) -> DataFrame:
    results = materialize(results.withColumnRenamed("doc_id", "original"), "groups")
    duplicate_results = join_skewed(
        duplicates, results, ["original"], spread_by=["doc_id"]
    )
    has_words = F.col("n_shingles") > 0
    columns = [
        F.when(has_words, F.coalesce("component", "original"))
        .otherwise(F.col("doc_id"))
        .alias("component_id")
    ]
    if "links" in results.columns:
        columns.append(
            F.coalesce(F.when(has_words, F.col("links")), F.lit(0)).alias("n_links")
        )
    all_results = results.withColumn("doc_id", F.col("original")).unionByName(
        duplicate_results
    )
    return all_results.select("doc_id", "n_shingles", *columns)


def _required_cell_count(cell_size: int) -> Column:
    return F.ceil(F.sum(1 + F.col("n_shingles") / _SHINGLES_PER_SIZE_UNIT) / cell_size)


def _hash_partition_id(salt: str) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit(salt)), F.col("parts"))


def _all_partition_ids() -> Column:
    return F.sequence(F.lit(0), F.col("parts") - 1)


def _assign_cells(
    corpus: DataFrame,
    prefix_terms: DataFrame,
    duplicate_counts: DataFrame,
    width: int,
    cell_size: int,
) -> DataFrame:
    """Compute shingles and assign a cell for each document that shares a prefix term with another.

    A *cluster* is the set of documents with the same ``leader``, the smallest id in any of their terms' posting lists.
    It is hash-partitioned across as many cells as it needs. Its ``centre`` is the member with the lowest ``novelty``:
    when edited copies are similar to their original but not to each other, that is the original.
    """
    postings = prefix_terms.select(
        "doc_id", "n_shingles", "novelty", F.explode("terms").alias("term")
    )
    term_stats = postings.groupBy("term").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("holders")
    )
    shared_postings = join_skewed(
        postings, term_stats.where(F.col("holders") > 1), ["term"], spread_by=["doc_id"]
    )
    members = shared_postings.groupBy("doc_id", "n_shingles", "novelty").agg(
        F.min("leader").alias("leader"), F.collect_set("term").alias("terms")
    )
    members = materialize(
        members.join(duplicate_counts, "doc_id", "left").fillna(0, ["twins"]), "members"
    )
    clusters = members.groupBy("leader").agg(
        _required_cell_count(cell_size).alias("parts"),
        F.count("*").alias("relatives"),
        F.min(F.struct("novelty", "doc_id"))["doc_id"].alias("centre"),
    )
    is_sampled = (
        F.pmod(F.xxhash64("doc_id", F.lit("pivot")), F.col("relatives")) < _NUM_PIVOTS
    )
    assigned = join_skewed(
        members, clusters, ["leader"], spread_by=["doc_id"]
    ).withColumns(
        {
            "cell": F.xxhash64("leader", _hash_partition_id("cell")),
            "pivot": is_sampled | (F.col("doc_id") == F.col("centre")),
        }
    )
    schema = ", ".join(
        f"`{name}` {dtype}"
        for name, dtype in [*assigned.dtypes, ("shingles", "binary")]
    )
    with_text = join_to_corpus(corpus, assigned, "inner").select(
        *assigned.columns, "text"
    )
    return materialize(
        map_batches(with_text, partial(_shingle_batches, width=width), schema),
        "residents",
    )


def _shingle_batches(batches: Batches, width: int) -> Iterator[Columns]:
    for batch in slice_batches(batches):
        shingle_sets = compute_shingle_sets(batch["text"].to_pylist(), width)
        yield *batch.drop_columns("text").columns, [
            shingles.tobytes() for shingles in shingle_sets
        ]


def _build_intra_cell_assignments(residents: DataFrame, with_pivots: bool) -> DataFrame:
    """Assign each document to its own cell, optionally replicating pivots to every cell in their cluster."""
    partition_ids = F.when(
        F.col("pivot") & F.lit(with_pivots), _all_partition_ids()
    ).otherwise(F.array(_hash_partition_id("cell")))
    return residents.withColumn("part", F.explode(partition_ids)).withColumns(
        {
            "room": F.xxhash64("leader", "part"),
            "label": F.col("doc_id"),
            "asks": F.lit(True),
            "answers": F.lit(True),
        }
    )


def _min_label_per_document(edges: DataFrame) -> DataFrame:
    return edges.groupBy("doc_id").agg(F.min("label").alias("label"))


def _plan_visits(
    residents: DataFrame, at_home: DataFrame, everywhere: bool
) -> DataFrame:
    """Return the other cells where a document may have a link that merges two groups (any link if ``everywhere``)."""
    labels = _min_label_per_document(at_home)
    group_sizes = labels.groupBy("label").agg(F.count("*").alias("size"))
    labelled_docs = residents.select("doc_id", "n_shingles", "cell", "terms").join(
        join_skewed(labels, group_sizes, ["label"], spread_by=["doc_id"]), "doc_id"
    )
    postings = (
        materialize(labelled_docs, "labelled")
        .withColumn("term", F.explode("terms"))
        .drop("terms")
    )
    term_stats = postings.groupBy("term").agg(
        (F.min("cell") != F.max("cell")).alias("spread"),
        (F.min("label") != F.max("label")).alias("mixed"),
        F.max(F.struct("size", "label"))["label"].alias("largest"),
    )
    probe_terms = term_stats.where(
        F.col("spread") & (F.col("mixed") | F.lit(everywhere))
    ).select("term", "largest")
    postings = join_skewed(
        postings, materialize(probe_terms, "terms"), ["term"], spread_by=["doc_id"]
    )
    postings = materialize(postings, "postings")
    queries = postings.where((F.col("label") != F.col("largest")) | F.lit(everywhere))
    targets = postings.select("term", F.col("cell").alias("host")).distinct()
    probes = join_skewed(
        queries,
        targets,
        ["term"],
        condition=F.col("cell") != F.col("host"),
        spread_by=["doc_id"],
    )
    return materialize(
        probes.select("doc_id", "n_shingles", F.col("host").alias("cell")).distinct(),
        "visits",
    )


def _build_cross_cell_assignments(
    residents: DataFrame, at_home: DataFrame, probes: DataFrame, cell_size: int
) -> DataFrame:
    """Split a cell's incoming queries into bounded-size partitions and replicate the cell's documents to each."""
    partition_counts = materialize(
        probes.groupBy("cell").agg(_required_cell_count(cell_size).alias("parts")),
        "parties",
    )
    queries = join_skewed(probes, partition_counts, ["cell"], spread_by=["doc_id"])
    candidates = residents.select("doc_id", "cell").join(partition_counts, "cell")
    assignments = queries.select(
        "doc_id",
        "cell",
        _hash_partition_id("party").alias("part"),
        F.lit(True).alias("asks"),
    ).union(
        candidates.select(
            "doc_id", "cell", F.explode(_all_partition_ids()), F.lit(False)
        )
    )
    assignments = assignments.join(_min_label_per_document(at_home), "doc_id").select(
        "doc_id",
        "label",
        F.xxhash64("cell", "part").alias("room"),
        "asks",
        (~F.col("asks")).alias("answers"),
    )
    return join_to_corpus(residents, assignments, "inner")


def _search_cells(seats: DataFrame, percent: int, count_links: bool) -> DataFrame:
    """Search each ``room`` group. Documents sharing a ``label`` are connected to each other and to that ``doc_id``."""
    seats = seats.select(
        "room",
        "doc_id",
        "label",
        "pivot",
        "asks",
        "answers",
        "twins",
        "n_shingles",
        "shingles",
    )
    partitioned = seats.repartition(get_shuffle_partitions(seats.sparkSession), "room")
    search = partial(_search_candidate_group, percent=percent, count_links=count_links)
    return materialize(
        map_groups(partitioned, "room", search, "doc_id long, label long, links long"),
        "links",
    )


def _search_candidate_group(
    seats: pa.Table, percent: int, count_links: bool
) -> Columns:
    seats = seats.sort_by([("n_shingles", "ascending"), ("doc_id", "ascending")])
    labels, is_pivot, is_query, is_candidate, duplicate_counts = (
        seats[name].to_numpy()
        for name in ("label", "pivot", "asks", "answers", "twins")
    )
    shingle_sets = [
        np.frombuffer(buffer, np.uint64) for buffer in seats["shingles"].to_pylist()
    ]
    prefilter = SizeAndParityFilter(shingle_sets, percent)
    get_index = cache(partial(InvertedLists, shingle_sets, percent))
    # Groups are numbered in priority order. Pivot labels come first so that a cluster's cells agree on the label.
    ordered_labels = list(
        dict.fromkeys(labels[np.lexsort((labels, ~is_pivot))].tolist())
    )
    label_to_group = {label: group_id for group_id, label in enumerate(ordered_labels)}
    groups = np.array([label_to_group[label] for label in labels.tolist()])
    links = np.zeros(len(shingle_sets), np.int64)

    remaining = np.flatnonzero(is_candidate)
    for query in [
        *np.flatnonzero(is_query & is_pivot),
        *np.flatnonzero(is_query & ~is_pivot),
    ]:
        others = remaining[remaining != query]
        if count_links:
            matches = list(
                get_index().search(query, prefilter.passing(query, others).tolist())
            )
            links[query] = len(matches) + duplicate_counts[matches].sum()
            _merge_groups(groups, [query, *matches])
            continue
        remaining = others
        candidates = prefilter.passing(query, others[groups[others] != groups[query]])
        while (
            len(candidates)
            and (match := next(get_index().search(query, candidates.tolist()), None))
            is not None
        ):
            _merge_groups(groups, [query, match])
            candidates = candidates[
                (candidates > match) & (groups[candidates] != groups[query])
            ]
    return seats["doc_id"], np.array(ordered_labels, np.int64)[groups], links


def _merge_groups(groups: np.ndarray, members: list[int]) -> None:
    merge_mask = np.zeros(len(groups), bool)
    merge_mask[groups[members]] = True
    groups[merge_mask[groups]] = groups[members].min()
