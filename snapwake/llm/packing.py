"""Packing by power-of-two decomposition (Pouransari et al., "Dataset Decomposition", 2024).

Each document is split into chunks whose lengths follow the binary decomposition of its token count.
Each chunk is one training sequence, and sequences are bucketed by length. As a result, no sequence
crosses a document boundary, and batches drawn from a single bucket need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, floor, greatest, lit

from snapwake.functions.columns import get_columns
from snapwake.llm.frames import (
    with_row_index,
    get_shuffle_partitions,
    stored,
    uniform_hash,
)
from snapwake.llm.texts import to_binary_array, lengths_to_offsets, text_slices
from snapwake.llm.tokens import Encoder, Vocabulary

MAX_LENGTH = 2048
BATCH_TOKENS = 2**19

# Larger than the default slice size, since each distinct word in a slice costs a Python lookup.
_SLICE_BYTES = 4 * 2**20


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_length: int = MAX_LENGTH,
    batch_tokens: int = BATCH_TOKENS,
    seed: int = 0,
) -> DataFrame:
    """Pack `docs` into training sequences.

    See `chunk_documents` and `assign_sequence_batches` for the output columns. Write the result
    partitioned by `length` to get one directory per bucket.
    """
    return assign_sequence_batches(
        chunk_documents(docs, vocabulary, max_length), batch_tokens, seed
    )


def chunk_documents(
    docs: DataFrame, vocabulary: Vocabulary, max_length: int = MAX_LENGTH
) -> DataFrame:
    """Tokenize and split each document into chunks of `max_length`, then decreasing powers of two.

    Returns `doc_id`, `start` (token offset within the document), `length`, `doc_tokens` and `ids`
    (little-endian uint32 token ids); other input columns are dropped. Every token belongs to
    exactly one chunk. Null or empty text yields only the end-of-document token. Each row is treated
    as a separate document, even if its `doc_id` is null or duplicated.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError(f"max_length must be a power of two, not {max_length}")

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The tokenizer cannot reuse memory that earlier tasks on this worker left in Arrow's pool.
        pa.default_memory_pool().release_unused()
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(vocabulary)
            for rows, texts in text_slices(batch["text"], _SLICE_BYTES):
                yield _pieces(batch["doc_id"][rows], *encoder.encode(texts), max_length)
        # The worker is reused across tasks, and Arrow would otherwise retain its freed pages.
        pa.default_memory_pool().release_unused()

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, start long, length long, doc_tokens long, ids binary"
    return docs.select("doc_id", "text").mapInArrow(chunk_partition, schema)


def _pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_tokens: np.ndarray, max_length: int
) -> pa.RecordBatch:
    chunk_sizes = max_length >> np.arange(max_length.bit_length())
    chunk_counts = doc_tokens[:, None] // chunk_sizes
    chunk_counts[:, 1:] &= 1
    lengths = np.repeat(np.tile(chunk_sizes, len(chunk_counts)), chunk_counts.ravel())
    doc_indices = np.repeat(np.arange(len(chunk_counts)), chunk_counts.sum(axis=1))
    offsets = lengths_to_offsets(lengths)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": offsets[:-1] - lengths_to_offsets(doc_tokens)[doc_indices],
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "ids": to_binary_array(ids, offsets),
        }
    )


def assign_sequence_batches(
    chunks_df: DataFrame, batch_tokens: int = BATCH_TOKENS, seed: int = 0
) -> DataFrame:
    """Turn each chunk into a sequence by adding `sequence_id`, `offset` (always 0) and `batch`.

    Sequence ids are contiguous from 0 and ordered by bucket, shortest first. Order within a bucket
    is pseudorandom and depends only on the seed and the chunks. `batch` is the batch index within
    the bucket; a batch holds at most `batch_tokens` tokens, or a single sequence if that is longer.
    Sequences are assigned round-robin, so copies of a duplicated document, which sort next to each
    other, are spread across batches.
    """
    chunks_df = stored(chunks_df, "pieces")
    length, count = col("length"), col("count")
    sort_key = uniform_hash(seed, "doc_id", "start", "doc_tokens")
    # Sort each bucket in as many sort key ranges as there are shuffle partitions.
    num_partitions = get_shuffle_partitions(chunks_df.sparkSession)
    partition_key = length * num_partitions + floor(sort_key * num_partitions)
    sequences_df = with_row_index(
        chunks_df,
        partition_key,
        [sort_key, *get_columns(chunks_df.columns)],
        "sequence_id",
    )

    batch_size = greatest(floor(batch_tokens / length), lit(1))
    counts_df = chunks_df.groupBy("length").count()
    buckets_df = counts_df.select(
        "length",
        (F.sum(count).over(Window.orderBy("length")) - count).alias("first_id"),
        ceil(count / batch_size).alias("batches"),
    )
    batch = (col("sequence_id") - buckets_df["first_id"]) % buckets_df["batches"]
    return sequences_df.join(broadcast(buckets_df), "length").select(
        *get_columns(sequences_df.columns),
        lit(0).cast("long").alias("offset"),
        batch.alias("batch"),
    )
