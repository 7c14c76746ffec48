"""Build unpadded, single-document training sequences by power-of-two decomposition.

A document is split by the binary representation of its token count, longest chunk first, and each chunk becomes one
sequence. Sequences are bucketed by length, and batches with a fixed token count are drawn from each bucket. See
Pouransari et al., "Dataset Decomposition: Faster LLM Training with Variable Sequence Length Curriculum" (2024).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.llm.tasks import small_batch_settings
from viewledger.llm.tokens import Vocabulary, encode_documents
from viewledger.operators.ordered import with_running_totals
from viewledger.scratch import materialize


def pack_sequences(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_length: int = 1024,
    batch_tokens: int = 1 << 16,
) -> DataFrame:
    """Split each document's token ids into sequences whose lengths are powers of two up to ``max_length``.

    Returns one row per sequence: ``sequence_id``, contiguous from 0 and ordered by descending length, then by
    document and offset; its ``length``; ``batch_no``, the index of its batch of ``batch_tokens`` within the bucket;
    ``doc_id``; ``start``, its token offset in the document; ``doc_tokens``; and the packed ``ids``.

    Every token belongs to exactly one sequence. A null or empty text yields one sequence containing only the
    end-of-document token. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    if (
        max_length < 1
        or max_length.bit_count() != 1
        or batch_tokens < 1
        or batch_tokens % max_length
    ):
        raise ValueError(
            "max_length must be a power of two, and batch_tokens a multiple of it"
        )
    id_bytes = vocabulary.id_bytes
    encoded = encode_documents(docs, vocabulary).withColumn(
        "doc_tokens", (F.length("ids") / id_bytes).cast("long")
    )
    with small_batch_settings(docs.sparkSession):
        encoded = materialize(encoded, "tokens", compression="zstd")
    doc_tokens = F.col("doc_tokens")
    length = F.col("length")
    chunk_index = F.col("number")

    # A run is a document's chunks of one length: any number at max_length, and at most one at each shorter length.
    lengths = [max_length >> shift for shift in range(max_length.bit_length())]
    remaining = F.when(length == max_length, doc_tokens).otherwise(
        doc_tokens % (2 * length)
    )
    bucket_lengths = F.transform(F.lit(lengths), lambda size: size.cast("long"))
    runs = (
        encoded.withColumn("length", F.explode(bucket_lengths))
        .withColumns(
            {"start": doc_tokens - remaining, "pieces": F.floor(remaining / length)}
        )
        .where(F.col("pieces") > 0)
        .withColumn(
            "ids",
            F.substring(
                "ids",
                F.col("start") * id_bytes + 1,
                F.col("pieces") * length * id_bytes,
            ),
        )
    )
    bucket_offsets = runs.agg(
        F.map_from_arrays(
            bucket_lengths,
            F.array(
                *(
                    F.sum(F.col("pieces") * (length > size).cast("int"))
                    for size in lengths
                )
            ),
        )
    ).scalar()

    runs_with_offsets = with_running_totals(
        runs, ["length"], "doc_id", {"pieces": F.col("pieces")}
    )
    chunk_indices = F.sequence(
        F.lit(0), F.floor(F.length("ids") / (length * id_bytes)) - 1
    )
    index_in_bucket = F.col("pieces_before") + chunk_index
    return runs_with_offsets.withColumn("number", F.explode(chunk_indices)).select(
        (bucket_offsets[length] + index_in_bucket).alias("sequence_id"),
        "length",
        F.floor(index_in_bucket * length / batch_tokens).alias("batch_no"),
        "doc_id",
        (F.col("start") + chunk_index * length).alias("start"),
        "doc_tokens",
        F.substring(
            "ids", chunk_index * length * id_bytes + 1, length * id_bytes
        ).alias("ids"),
    )
