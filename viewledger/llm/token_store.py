"""Store token ids in raw binary shards, with a minimal perfect hash index for constant-time lookup by document.

A store is a directory with the following layout. All integers are little-endian.

``shards/*.ids``
    Token ids for a range of documents, concatenated in ascending ``doc_id`` order with no delimiters.
``shards/*.keys``
    The shard's ``doc_id`` values as 64-bit integers. Used only to list documents, not for lookups.
``index/*.mph``
    The index for one hash partition: the 64-bit length of a serialized :class:`PerfectHash`, the function itself, and
    one ``INDEX_ENTRY_DTYPE`` record per slot. Each record's fingerprint rejects unknown keys with a false positive
    rate of 1 in 2 ** 32.
``manifest``
    Parquet with one row per shard and index partition, written last. Each task attempt uses unique file names and
    only files in the manifest are read, so failed or retried tasks are safe.

Tasks access the files through ``pyarrow.fs``.
"""

import uuid
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.llm.corpus import select_clean_texts
from viewledger.llm.perfect_hash import PerfectHash, seeded_hashes
from viewledger.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_groups,
    get_bytes_and_offsets,
    get_shuffle_partitions,
)
from viewledger.llm.tokens import Vocabulary
from viewledger.operators.joins import join_skewed
from viewledger.operators.ordered import with_running_totals
from viewledger.scratch import materialize
from viewledger.sources.folders import Folder

# ``offset`` and ``n_tokens`` are measured in tokens, not bytes.
INDEX_ENTRY_DTYPE = np.dtype(
    [("fingerprint", "<u4"), ("shard", "<u4"), ("offset", "<u8"), ("n_tokens", "<u4")]
)
KEYS_PER_PART = 100_000

_PART_SEED, _FINGERPRINT_SEED = -1, -2
_READ_BYTES = 4 << 20
_MAX_OPEN_PARTS = 1024
_LOCATION_SCHEMA = "doc_id long, shard long, offset long, n_tokens long"
_MANIFEST_SCHEMA = "kind string, number long, file string, tokens_before long, id_bytes int, parts long"


def write_token_store(
    docs: DataFrame,
    vocabulary: Vocabulary,
    folder: str,
    shards: int | None = None,
    keys_per_part: int = KEYS_PER_PART,
) -> None:
    """Tokenize each document in full and write the ids to a new store in ``folder``.

    The output is range-partitioned by ``doc_id`` into at most ``shards`` shards (default: one per shuffle partition).
    A null or empty text is stored as just the end-of-document token. Rows with a null ``doc_id`` are dropped and the
    rest are deduplicated on it. Empty input produces an empty store.
    """
    spark = docs.sparkSession
    root = Folder(spark, folder)
    if root.names():
        raise FileExistsError(f"{folder} is not empty")
    shards = shards or get_shuffle_partitions(spark)
    partitioned_df = select_clean_texts(docs).repartitionByRange(shards, "doc_id")
    write_shard = partial(_write_shard, vocabulary=vocabulary, url=root.arrow_url)
    written_df = map_batches(
        partitioned_df.sortWithinPartitions("doc_id"),
        write_shard,
        f"{_LOCATION_SCHEMA}, file string",
    )
    locations_df = materialize(written_df, "places")

    num_parts = max(locations_df.count() // keys_per_part + 1, shards)
    keyed_df = map_batches(
        locations_df.drop("file"),
        partial(_add_part_column, parts=num_parts),
        f"{_LOCATION_SCHEMA}, part long",
    )
    index_df = map_groups(
        keyed_df,
        "part",
        partial(_write_index_part, url=root.arrow_url),
        "number long, file string",
    )
    sizes_df = locations_df.groupBy(F.col("shard").alias("number"), "file").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    shards_df = with_running_totals(
        sizes_df.withColumn("kind", F.lit("shard")),
        ["kind"],
        "number",
        {"tokens": F.col("n_tokens")},
    )
    manifest_df = shards_df.unionByName(
        index_df.withColumn("kind", F.lit("index")), allowMissingColumns=True
    )
    metadata_cols = F.lit(vocabulary.id_bytes).alias("id_bytes"), F.lit(num_parts).cast(
        "long"
    ).alias("parts")
    manifest_df.select(
        "kind", "number", "file", "tokens_before", *metadata_cols
    ).write.parquet(f"{root.location}/manifest")


def read_token_store(
    spark: SparkSession, folder: str, keys: DataFrame | None = None
) -> DataFrame:
    """Use the index to read the documents whose ``doc_id`` is in ``keys``, or all documents if ``keys`` is None.

    Returns ``doc_id``, ``start`` (the document's token offset within the store), ``n_tokens`` and the packed ``ids``.
    Keys are deduplicated, and null or unknown keys are ignored.
    """
    root = Folder(spark, folder)
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(
        f"{root.location}/manifest"
    )
    shards_df = manifest_df.where(F.col("kind") == "shard").withColumnRenamed(
        "number", "shard"
    )
    index_df = manifest_df.where(F.col("kind") == "index").select(
        F.col("number").alias("part"), "file"
    )
    if keys is None:
        files_df = shards_df.select("file").repartition(
            spark.sparkContext.defaultParallelism, "file"
        )
        keys = map_batches(
            files_df, partial(_list_keys, url=root.arrow_url), "doc_id long"
        )
    else:
        keys = keys.select(F.col("doc_id").cast("long")).dropna().distinct()

    num_parts = manifest_df.agg(F.max("parts")).first()[0] or 1
    # Materialize the keys, or Spark would estimate their size from the short list of file names and broadcast them.
    keyed_df = materialize(
        map_batches(
            keys, partial(_add_part_column, parts=num_parts), "doc_id long, part long"
        ),
        "keys",
    )
    lookups_df = (
        keyed_df.join(index_df, "part").repartition("part").sortWithinPartitions("part")
    )
    locations_df = materialize(
        map_batches(
            lookups_df,
            partial(_look_up_locations, url=root.arrow_url),
            _LOCATION_SCHEMA,
        ),
        "places",
    )
    joined_df = join_skewed(locations_df, shards_df, ["shard"], spread_by=["doc_id"])
    sorted_df = joined_df.repartitionByRange(
        get_shuffle_partitions(spark), "doc_id"
    ).sortWithinPartitions("doc_id")
    read_ids = partial(_read_ids, url=root.arrow_url)
    return map_batches(
        sorted_df, read_ids, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenStore:
    """Random access to documents without Spark, for training jobs. A lookup costs one index read and one shard read."""

    def __init__(self, url: str):
        self._files, self._root = FileSystem.from_uri(url)
        rows = pq.read_table(
            f"{self._root}/manifest", filesystem=self._files
        ).to_pylist()
        self._listed = {(row["kind"], row["number"]): row for row in rows}
        self._parts = rows[0]["parts"] if rows else 1
        self._index_part = lru_cache(_MAX_OPEN_PARTS)(partial(_IndexPart, url))

    def __getitem__(self, doc_id: int) -> np.ndarray:
        key = np.array([doc_id], np.int64)
        part = self._listed.get(("index", int(_hash_to_parts(key, self._parts)[0])))
        entries = self._index_part(part["file"]).find(key)[1] if part else ()
        if not len(entries):
            raise KeyError(doc_id)
        _, shard_id, offset, n_tokens = entries[0].tolist()
        shard = self._listed["shard", shard_id]
        with self._files.open_input_file(f"{self._root}/{shard['file']}.ids") as source:
            content = source.read_at(
                n_tokens * shard["id_bytes"], offset * shard["id_bytes"]
            )
        return np.frombuffer(content, f"<u{shard['id_bytes']}")


class _IndexPart:
    """Reader for one index file. Only the hash function is kept in memory."""

    def __init__(self, url: str, file: str):
        self._files, root = FileSystem.from_uri(url)
        self._path = f"{root}/{file}.mph"
        with self._files.open_input_file(self._path) as source:
            self._function = PerfectHash.from_bytes(
                source.read(int.from_bytes(source.read(8), "little"))
            )
            self._entries_at = source.tell()

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``keys`` found in the index, along with their entries."""
        slots = self._function.slots(keys)
        keys, slots = keys[slots >= 0], slots[slots >= 0]
        if not len(keys):
            return keys, np.empty(0, INDEX_ENTRY_DTYPE)
        min_slot = int(slots.min())
        num_slots = int(np.ptp(slots)) + 1
        with self._files.open_input_file(self._path) as source:
            content = source.read_at(
                num_slots * INDEX_ENTRY_DTYPE.itemsize,
                self._entries_at + min_slot * INDEX_ENTRY_DTYPE.itemsize,
            )
        entries = np.frombuffer(content, INDEX_ENTRY_DTYPE)[slots - min_slot]
        is_match = entries["fingerprint"] == _compute_fingerprints(keys)
        return keys[is_match], entries[is_match]


def _hash_to_parts(keys: np.ndarray, parts: int) -> np.ndarray:
    return (seeded_hashes(keys, _PART_SEED) % parts).astype(np.int64)


def _compute_fingerprints(keys: np.ndarray) -> np.ndarray:
    return seeded_hashes(keys, _FINGERPRINT_SEED).astype(np.uint32)


def _add_part_column(batches: Batches, parts: int) -> Iterator[Columns]:
    for batch in batches:
        yield *batch.columns, _hash_to_parts(batch["doc_id"].to_numpy(), parts)


def _make_unique_path(
    url: str, subfolder: str, partition_id: int
) -> tuple[FileSystem, str, str]:
    """Return the file system and the full and store-relative forms of an extensionless path unique to this attempt."""
    fs, root = FileSystem.from_uri(url)
    fs.create_dir(f"{root}/{subfolder}")
    relative_path = f"{subfolder}/{partition_id:06d}-{uuid.uuid4().hex[:12]}"
    return fs, f"{root}/{relative_path}", relative_path


def _write_shard(
    batches: Batches, vocabulary: Vocabulary, url: str
) -> Iterator[Columns]:
    encoded_batches = vocabulary.encode(batches)
    if (first_batch := next(encoded_batches, None)) is None:
        return
    shard_id = TaskContext.get().partitionId()
    fs, path, relative_path = _make_unique_path(url, "shards", shard_id)
    with fs.open_output_stream(f"{path}.ids") as ids_stream, fs.open_output_stream(
        f"{path}.keys"
    ) as keys_stream:
        for doc_ids, ids in chain([first_batch], encoded_batches):
            data, byte_offsets = get_bytes_and_offsets(ids)
            token_offsets = (ids_stream.tell() + byte_offsets) // vocabulary.id_bytes
            ids_stream.write(data)
            keys_stream.write(doc_ids.to_numpy().astype("<i8"))
            yield doc_ids, np.full(len(ids), shard_id), token_offsets[:-1], np.diff(
                token_offsets
            ), [relative_path] * len(ids)


def _write_index_part(places: pa.Table, url: str) -> Columns:
    keys = places["doc_id"].to_numpy()
    part_id = places["part"][0].as_py()
    perfect_hash = PerfectHash.build(keys)
    slots = perfect_hash.slots(keys)
    entries = np.empty(len(keys), INDEX_ENTRY_DTYPE)
    entries["fingerprint"][slots] = _compute_fingerprints(keys)
    for field in INDEX_ENTRY_DTYPE.names[1:]:
        entries[field][slots] = places[field].to_numpy()
    fs, path, relative_path = _make_unique_path(url, "index", part_id)
    with fs.open_output_stream(f"{path}.mph") as index_stream:
        header = perfect_hash.to_bytes()
        index_stream.write(
            len(header).to_bytes(8, "little") + header + entries.tobytes()
        )
    return [part_id], [relative_path]


def _group_by_file(batches: Batches) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        offset = 0
        for file, rows in groupby(batch["file"].to_pylist()):
            count = sum(1 for _ in rows)
            yield file, batch.slice(offset, count)
            offset += count


def _list_keys(batches: Batches, url: str) -> Iterator[Columns]:
    fs, root = FileSystem.from_uri(url)
    for file, _ in _group_by_file(batches):
        with fs.open_input_stream(f"{root}/{file}.keys") as source:
            while content := source.read(_READ_BYTES):
                yield [np.frombuffer(content, "<i8")]


def _look_up_locations(batches: Batches, url: str) -> Iterator[Columns]:
    for file, batch in _group_by_file(batches):
        keys, entries = _IndexPart(url, file).find(batch["doc_id"].to_numpy())
        yield keys, *(
            entries[field].astype(np.int64) for field in INDEX_ENTRY_DTYPE.names[1:]
        )


def _read_ids(batches: Batches, url: str) -> Iterator[Columns]:
    """Read token ids, coalescing nearby byte ranges into one request. Input rows must be in storage order."""
    fs, root = FileSystem.from_uri(url)
    for file, batch in _group_by_file(batches):
        offsets = batch["offset"].to_numpy()
        counts = batch["n_tokens"].to_numpy()
        id_bytes = batch["id_bytes"][0].as_py()
        tokens_before = batch["tokens_before"][0].as_py()
        starts, ends = offsets * id_bytes, (offsets + counts) * id_bytes
        with fs.open_input_file(f"{root}/{file}.ids") as source:
            for indices in np.split(
                np.arange(len(batch)),
                np.flatnonzero(np.diff(starts // _READ_BYTES)) + 1,
            ):
                base_offset = starts[indices[0]]
                content = source.read_at(ends[indices[-1]] - base_offset, base_offset)
                ids = [
                    content[start:end]
                    for start, end in zip(
                        starts[indices] - base_offset, ends[indices] - base_offset
                    )
                ]
                yield batch["doc_id"].take(indices), tokens_before + offsets[
                    indices
                ], counts[indices], ids
