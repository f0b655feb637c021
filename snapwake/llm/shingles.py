"""Build word shingle sets and find the shingles that are shared between sets.

Shingles are 64-bit hashes. A set is keyed by its size and a 64-bit digest, so any number of exact
duplicates of a text collapse into a single set up front.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline

from snapwake.llm.frames import get_shuffle_partitions
from snapwake.llm.texts import (
    Words,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    text_bytes,
    make_text_udf,
    text_slices,
    window_hashes,
)

# Key columns that identify a shingle set.
SET_KEY = ["digest", "n_shingles"]

_SLICE_BYTES = 6 * 2**20
_SHINGLES_PER_BUCKET = 2_500_000
_SET_CACHE_SIZE = 500_000

# A shingle is a candidate common shingle if it occurs in at least this many sets of one slice.
_SLICE_FREQUENCY_THRESHOLD = 8

# A common shingle accounts for at least 1/N of all occurrences, so at most N shingles are common.
_COMMON_SHINGLE_DIVISOR = 2**20

# A set becomes a candidate only if this fraction of its required overlap is observed.
_WITNESS_SHARE = Fraction(1, 8)

# A shuffle block has one header and `count` entries per set: shingles, or shingles with counts.
_HEADER_DTYPE = np.dtype([("digest", "<i8"), ("n_shingles", "<i4"), ("count", "<i4")])
_SHINGLE_DTYPE = np.dtype("<i8")
_SHINGLE_COUNT_DTYPE = np.dtype([("holders", "<u4"), ("shingle", "<i8")])
_SHUFFLE_BLOCK_SCHEMA = "bucket int, headers binary, entries binary"


@dataclass(frozen=True)
class _ShingleCounts:
    """Lookup table from a shingle to the number of sets that contain it."""

    shingles: np.ndarray
    holders: np.ndarray

    def of(self, shingles: np.ndarray) -> np.ndarray:
        """Return the count of each shingle, or 0 if it is not in the table."""
        indices = pc.index_in(pa.array(shingles), pa.array(self.shingles)).fill_null(-1)
        return np.append(self.holders, 0)[indices.to_numpy()]

    def before(self, other: _ShingleCounts) -> _ShingleCounts:
        """Concatenate two tables, with this one taking precedence in lookups."""
        shingles = np.append(self.shingles, other.shingles)
        return _ShingleCounts(shingles, np.append(self.holders, other.holders))


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct `width`-word shingles as sorted hashes, ignoring ASCII case.

    A text with fewer words yields one shingle of all its words; a text with no words yields none.
    """
    words = Words.of(texts, lower=True)
    hashes = words.hashes()
    windows = window_hashes(hashes, width).view(np.int64)
    sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start >= width:
            ordered = np.sort(windows[start : end - width + 1])
            sets.append(ordered[np.append(True, ordered[1:] != ordered[:-1])])
        else:
            sets.append(
                window_hashes(hashes[start:end], max(1, end - start)).view(np.int64)
            )
    return sets


def _hash_sets(sets: list[np.ndarray]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, sets), np.uint64).view(np.int64)


def _sizes(sets: list[np.ndarray]) -> np.ndarray:
    return np.fromiter(map(len, sets), np.int64)


def summarize_shingle_set(text: Column | str, width: int) -> Column:
    """Summarize a text's shingle set as a struct of `digest`, `n_shingles` and `frequent`.

    For the first text of each slice, `frequent` lists the slice's frequent shingles with the number
    of its sets that contain each one (`holders`). It is empty for all other texts.
    """

    def summarize(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, width)
        digests = _hash_sets(sets)
        distinct = dict(zip(digests.tolist(), sets))
        shingles, counts = np.unique(
            np.concatenate(list(distinct.values())), return_counts=True
        )
        is_frequent = counts >= _SLICE_FREQUENCY_THRESHOLD
        frequent = pa.StructArray.from_arrays(
            [counts[is_frequent], shingles[is_frequent]], _SHINGLE_COUNT_DTYPE.names
        )
        lists = to_list_array(frequent, np.append(0, np.full(len(sets), len(frequent))))
        return pa.StructArray.from_arrays(
            [digests, _sizes(sets), lists], [*SET_KEY, "frequent"]
        )

    entry_type = "struct<holders: long, shingle: long>"
    return_type = (
        f"struct<digest: long, n_shingles: long, frequent: array<{entry_type}>>"
    )
    return make_text_udf(summarize, return_type, _SLICE_BYTES)(text)


class ShingleExchange:
    """Finds the shingles that occur in more than one distinct set of a corpus.

    Shingles are packed into binary blocks and hash-partitioned into buckets of bounded size. To
    avoid skew, common shingles are counted in advance with partial aggregation and then salted
    across all buckets.
    """

    def __init__(self, summaries: DataFrame, width: int, num_texts: int, total: int):
        """`summaries` holds the `summarize_shingle_set` fields for `num_texts` texts, and `total`
        is the sum of their set sizes."""
        self._width = width
        self._texts = num_texts
        self._total = total
        self._common = _find_common_shingles(summaries, total)

    def promising_sets(self, docs: DataFrame, percent: int) -> DataFrame:
        """Return the keys of all sets with a match at this similarity, plus a few false positives.

        This is a prefix filter. Matching sets share `percent` of their shingles, so the first
        eighth of that overlap, in hash order, lies in a prefix of both: the first 30% at an 80%
        threshold. Only prefixes are shuffled, and sets with too few shared shingles are pruned.
        """
        common = self._common
        min_match_ratio = Fraction(percent, 100) * _WITNESS_SHARE
        prefix_ratio = 1 - Fraction(percent, 100) + min_match_ratio
        num_buckets = _bucket_count(docs, prefix_ratio * self._total + self._texts)
        matches = _apply_per_bucket(
            self._send(docs, prefix_ratio, num_buckets),
            num_buckets,
            _SHINGLE_DTYPE,
            lambda headers, shingles: _count_shared_shingles(headers, shingles, common),
            "digest long, n_shingles long, matches long",
        )
        per_set = matches.groupBy(*SET_KEY).agg(F.sum("matches").alias("matches"))
        threshold = col("n_shingles") * min_match_ratio.numerator
        return per_set.filter(
            col("matches") * min_match_ratio.denominator >= threshold
        ).select(*SET_KEY)

    def shared_shingles(self, docs: DataFrame, total: int) -> DataFrame:
        """Return the distinct sets of `docs` that share a shingle, with `n_shared` and `shared`: a
        struct of parallel arrays of each shared `shingle` and its count (`holders`), rarest first.

        `docs` may be any subset of the corpus, and `total` is its approximate shingle count.
        """
        common = self._common
        num_buckets = _bucket_count(docs, total)
        counted_blocks = _apply_per_bucket(
            self._send(docs, Fraction(1), num_buckets),
            num_buckets,
            _SHINGLE_DTYPE,
            lambda headers, shingles: _partition_shared_by_set(
                headers, shingles, common, num_buckets
            ),
            _SHUFFLE_BLOCK_SCHEMA,
        )
        shared_type = "struct<holders: array<long>, shingle: array<long>>"
        schema = f"digest long, n_shingles long, n_shared long, shared {shared_type}"
        return _apply_per_bucket(
            counted_blocks, num_buckets, _SHINGLE_COUNT_DTYPE, _assemble_sets, schema
        )

    def _send(
        self, docs: DataFrame, prefix_ratio: Fraction, num_buckets: int
    ) -> DataFrame:
        """Pack each set's prefix into shuffle blocks. Each task skips recently emitted sets."""
        width, common = self._width, self._common

        def emit_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen = set()
            for batch in batches:
                for _, texts in text_slices(batch["text"], _SLICE_BYTES):
                    sets = shingle_sets(texts, width)
                    keys = zip(_hash_sets(sets).tolist(), map(len, sets))
                    unseen = {
                        key: shingles
                        for key, shingles in zip(keys, sets)
                        if key not in seen
                    }
                    if len(seen) > _SET_CACHE_SIZE:
                        seen.clear()
                    seen.update(unseen)
                    if unseen:
                        yield _partition_by_shingle(
                            list(unseen.values()), prefix_ratio, common, num_buckets
                        )

        return docs.select("text").mapInArrow(emit_blocks, _SHUFFLE_BLOCK_SCHEMA)


def _bucket_count(docs: DataFrame, num_shingles: Fraction | int) -> int:
    return max(
        get_shuffle_partitions(docs.sparkSession),
        math.ceil(num_shingles / _SHINGLES_PER_BUCKET),
    )


def _find_common_shingles(summaries: DataFrame, total: int) -> _ShingleCounts:
    frequent = summaries.select(inline("frequent"))
    counts = frequent.groupBy("shingle").agg(F.sum("holders").alias("holders"))
    common = counts.filter(col("holders") >= total / _COMMON_SHINGLE_DIVISOR).toArrow()
    return _ShingleCounts(common["shingle"].to_numpy(), common["holders"].to_numpy())


def _apply_per_bucket(
    blocks: DataFrame,
    num_buckets: int,
    entry_type: np.dtype,
    func: Callable[[np.ndarray, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Repartition shuffle blocks by bucket and apply `func` to each bucket's headers and entries."""

    def process_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        headers, entries = bytearray(), bytearray()
        for batch in batches:
            headers.extend(text_bytes(batch["headers"])[0])
            entries.extend(text_bytes(batch["entries"])[0])
        if headers:
            yield func(
                np.frombuffer(headers, _HEADER_DTYPE),
                np.frombuffer(entries, entry_type),
            )

    return blocks.repartitionById(num_buckets, "bucket").mapInArrow(
        process_bucket, schema
    )


def _pack_shuffle_blocks(
    digests: np.ndarray,
    sizes: np.ndarray,
    set_ids: np.ndarray,
    entries: np.ndarray,
    bucket_ids: np.ndarray,
) -> pa.RecordBatch:
    """Pack entries into one row per destination bucket. Entries must be sorted by `set_ids`."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    runs, counts = np.unique(bucket_ids * len(digests) + set_ids, return_counts=True)
    run_buckets, run_set_ids = np.divmod(runs, len(digests))
    headers = np.rec.fromarrays(
        [digests[run_set_ids], sizes[run_set_ids], counts], dtype=_HEADER_DTYPE
    )
    nonempty_buckets, runs_per_bucket = np.unique(run_buckets, return_counts=True)
    offsets = lengths_to_offsets(runs_per_bucket)
    return pa.record_batch(
        {
            "bucket": nonempty_buckets.astype(np.int32),
            "headers": to_binary_array(headers, offsets),
            "entries": to_binary_array(
                entries[order], lengths_to_offsets(counts)[offsets]
            ),
        }
    )


def _partition_by_shingle(
    sets: list[np.ndarray],
    prefix_ratio: Fraction,
    common: _ShingleCounts,
    num_buckets: int,
) -> pa.RecordBatch:
    digests, sizes = _hash_sets(sets), _sizes(sets)
    lengths = -(-sizes * prefix_ratio.numerator // prefix_ratio.denominator)
    shingles = np.concatenate(
        [hashes[:length] for hashes, length in zip(sets, lengths.tolist())]
    )
    set_ids = offsets_to_segment_ids(lengths_to_offsets(lengths))
    bucket_ids = (
        np.where(common.of(shingles) > 0, digests[set_ids], shingles) % num_buckets
    )
    return _pack_shuffle_blocks(digests, sizes, set_ids, shingles, bucket_ids)


def _deduplicate_sets(headers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each distinct set's first header, and the set id of every header."""
    order = np.lexsort([headers[name] for name in SET_KEY])
    keys = headers[SET_KEY][order]
    is_first = np.append(True, keys[1:] != keys[:-1])
    set_ids = np.empty_like(order)
    set_ids[order] = np.cumsum(is_first) - 1
    return order[is_first], set_ids


def _find_shared_shingles(
    headers: np.ndarray, shingles: np.ndarray, common: _ShingleCounts
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a bucket's deduplicated headers and, for each occurrence of a shared shingle, its
    header index and a (count, shingle) entry."""
    # Deduplicate first, since multiple tasks may have emitted the same set.
    is_first = np.zeros(len(headers), bool)
    is_first[_deduplicate_sets(headers)[0]] = True
    headers, shingles = (
        headers[is_first],
        shingles[np.repeat(is_first, headers["count"])],
    )

    values, counts = np.unique(shingles, return_counts=True)
    local_counts = _ShingleCounts(values[counts > 1], counts[counts > 1])
    frequencies = common.before(local_counts).of(shingles)
    shared = np.flatnonzero(frequencies)
    capped = np.minimum(
        frequencies[shared], np.iinfo(_SHINGLE_COUNT_DTYPE["holders"]).max
    )
    entries = np.rec.fromarrays([capped, shingles[shared]], dtype=_SHINGLE_COUNT_DTYPE)
    return (
        headers,
        lengths_to_offsets(headers["count"]).searchsorted(shared, "right") - 1,
        entries,
    )


def _count_shared_shingles(
    headers: np.ndarray, shingles: np.ndarray, common: _ShingleCounts
) -> pa.RecordBatch:
    """Count each set's shared shingles in a bucket, omitting sets that have none."""
    headers, set_ids, _ = _find_shared_shingles(headers, shingles, common)
    matched_ids, match_counts = np.unique(set_ids, return_counts=True)
    key_columns = {
        name: headers[name][matched_ids].astype(np.int64) for name in SET_KEY
    }
    return pa.record_batch({**key_columns, "matches": match_counts})


def _partition_shared_by_set(
    headers: np.ndarray, shingles: np.ndarray, common: _ShingleCounts, num_buckets: int
) -> pa.RecordBatch:
    """Count a bucket's shingles and partition the shared ones by set digest."""
    headers, set_ids, entries = _find_shared_shingles(headers, shingles, common)
    digests = headers["digest"]
    return _pack_shuffle_blocks(
        digests, headers["n_shingles"], set_ids, entries, digests[set_ids] % num_buckets
    )


def _assemble_sets(headers: np.ndarray, entries: np.ndarray) -> pa.RecordBatch:
    first_indices, header_set_ids = _deduplicate_sets(headers)
    set_ids = np.repeat(header_set_ids, headers["count"])
    entries = entries[np.lexsort((entries["shingle"], entries["holders"], set_ids))]
    sizes = np.bincount(set_ids)
    lists = [
        to_list_array(entries[name].astype(np.int64), lengths_to_offsets(sizes))
        for name in _SHINGLE_COUNT_DTYPE.names
    ]
    return pa.record_batch(
        {
            **{name: headers[name][first_indices].astype(np.int64) for name in SET_KEY},
            "n_shared": sizes,
            "shared": pa.StructArray.from_arrays(lists, _SHINGLE_COUNT_DTYPE.names),
        }
    )
