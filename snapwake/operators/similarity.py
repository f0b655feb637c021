"""Text similarity join between two tables, using MinHash LSH to avoid a cross join."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    least,
    length,
    lit,
    md5,
    posexplode,
    sort_array,
    struct,
    transform,
    unhex,
    xxhash64,
)

from snapwake.functions.columns import evaluate_once
from snapwake.functions.text import jaccard, trigrams
from snapwake.operators.skew import (
    HotKeys,
    hot_key_join_threshold,
    size_aware_lookup,
    pair_join,
)
from snapwake.sources.scratch import materialize

# Wider bands yield fewer false positives, but more bands are needed to maintain recall.
DEFAULT_BAND_WIDTH = 6

# False negative rate for a pair exactly at the threshold; it is lower for more similar pairs.
DEFAULT_MISS_RATE = 0.002

# Size in 64-bit words of a label's two bitmaps. Every trigram flips one bit in each.
# The coarse one is copied to all of the label's buckets, the fine one only to its candidate pairs.
_BITMAP_WORDS = {"coarse": 4, "fine": 16}

# Tolerance that stops floating-point error from raising the required overlap by one trigram.
_ROUNDING = 1e-9

_SIDES = ("left", "right")


def find_similar_labels(
    left: DataFrame,
    right: DataFrame,
    threshold: float,
    band_width: int = DEFAULT_BAND_WIDTH,
    miss_rate: float = DEFAULT_MISS_RATE,
) -> DataFrame:
    """Return row pairs whose `label` trigrams have a Jaccard similarity of at least `threshold`.

    Each table must have one row per label. Returns both rows as the structs `left` and `right`,
    with their exact `similarity`. Labels are compared in full, regardless of length.

    Candidates are labels that share a MinHash band, which identical labels always do. They are
    then pruned by size and bitmap filters. Where common wording creates a hot bucket, they must
    also share one of their rarest trigrams. Only the banding step can cause false negatives.
    """
    collision_prob = threshold**band_width
    band_count = (
        math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
        if collision_prob < 1
        else 1
    )
    sides = [_add_signatures(rows, band_count, band_width) for rows in (left, right)]

    pairs = _candidates(sides, threshold)
    for name, side in zip(_SIDES, sides):
        pairs = pairs.join(_prefix_columns(name, side), f"{name}_id")
    pairs = pairs.filter(_meets_threshold(_overlap_upper_bound("fine"), threshold))
    pairs = pairs.select("left_row", "right_row").toDF(*_SIDES)

    grams = {f"{name}_grams": trigrams(col(name)["label"]) for name in _SIDES}
    similarity = evaluate_once(jaccard(*map(col, grams))).alias("similarity")
    scored = pairs.withColumns(grams).select(*_SIDES, similarity)
    return scored.filter(col("similarity") >= threshold)


def _add_signatures(rows: DataFrame, band_count: int, band_width: int) -> DataFrame:
    """Return each `row` that has trigrams, with its `id`, `size` in trigrams, `bands` and bitmaps."""
    label = col("label")
    tokenized = rows.filter(length(label) >= 3).select(
        unhex(md5(label)).alias("id"),
        struct("*").alias("row"),
        trigrams(label).alias("grams"),
    )
    hashes = transform("grams", lambda gram: xxhash64(gram))
    signatures = tokenized.withColumn(
        "signature", _minhash_signature(hashes, band_count, band_width)
    ).select("id", "row", array_size("grams").alias("size"), "signature.*")
    return materialize(signatures, "signatures").rows


def _minhash_signature(
    element_hashes: Column, band_count: int, band_width: int
) -> Column:
    """Compute a non-empty set's bitmaps and one hash per band of `band_width` MinHash values."""
    seeds = np.random.default_rng(0).integers(
        2**64, size=(band_count, band_width), dtype=np.uint64
    )
    # Multiplying by an odd number permutes the 64-bit integers.
    permutations = seeds | np.uint64(1)
    fields = ["bands", *_BITMAP_WORDS]

    @arrow_udf(", ".join(f"{name} array<bigint>" for name in fields))
    def compute_signature(sets: pa.Array) -> pa.Array:
        elements = sets.flatten().to_numpy().view(np.uint64)
        sizes = sets.value_lengths().to_numpy()
        offsets = np.cumsum(sizes) - sizes

        hashes = np.zeros((len(sets), band_count), np.uint64)
        for band, multipliers in enumerate(permutations):
            for multiplier in multipliers:
                hashes[:, band] += (
                    np.minimum.reduceat(elements * multiplier, offsets) * multiplier
                )

        row_indices = np.repeat(np.arange(len(sets)), sizes)
        bitmaps = [
            np.zeros((len(sets), words), np.uint64) for words in _BITMAP_WORDS.values()
        ]
        for bitmap in bitmaps:
            word, bit = np.divmod(
                elements % np.uint64(64 * bitmap.shape[1]), np.uint64(64)
            )
            np.bitwise_xor.at(bitmap, (row_indices, word), np.uint64(1) << bit)

        arrays = [
            pa.FixedSizeListArray.from_arrays(
                matrix.view(np.int64).ravel(), matrix.shape[1]
            )
            for matrix in (hashes, *bitmaps)
        ]
        return pa.StructArray.from_arrays(
            [a.cast(pa.list_(pa.int64())) for a in arrays], fields
        )

    return compute_signature(element_hashes)


def _candidates(sides: Sequence[DataFrame], threshold: float) -> DataFrame:
    """Return the distinct candidate pairs as `left_id` and `right_id`."""
    size = col("size")
    buckets = [
        side.select(
            "id", size, size.alias("usable"), "coarse", explode("bands").alias("bucket")
        )
        for side in sides
    ]
    hot_bucket_threshold = max(2, hot_key_join_threshold(sides[0].sparkSession) // 10)
    hot_buckets = HotKeys.sample(buckets, col("bucket"), hot_bucket_threshold)
    if hot_buckets:
        buckets = _split_by_rare_trigrams(sides, buckets, hot_buckets, threshold)

    hot_keys = None if hot_buckets else HotKeys()
    pairs = pair_join(
        *map(_prefix_columns, _SIDES, buckets), "bucket", "inner", hot_keys
    )
    max_overlap = least("left_usable", "right_usable", _overlap_upper_bound("coarse"))
    return (
        pairs.filter(_meets_threshold(max_overlap, threshold))
        .select("left_id", "right_id")
        .distinct()
    )


def _prefix_columns(side: str, rows: DataFrame) -> DataFrame:
    return rows.toDF(
        *(name if name == "bucket" else f"{side}_{name}" for name in rows.columns)
    )


def _overlap_upper_bound(bitmap: str) -> Column:
    """Bound the trigram overlap: each differing bit implies a trigram that only one label has."""
    words = range(_BITMAP_WORDS[bitmap])
    hamming_distance = sum(
        expr(f"bit_count(left_{bitmap}[{n}] ^ right_{bitmap}[{n}])") for n in words
    )
    return (col("left_size") + col("right_size") - hamming_distance) / 2


def _meets_threshold(shared: Column, threshold: float) -> Column:
    """Check whether an overlap of `shared` trigrams meets the Jaccard `threshold`."""
    total_size = col("left_size") + col("right_size")
    return shared >= total_size * (threshold / (1 + threshold)) - _ROUNDING


def _split_by_rare_trigrams(
    sides: Sequence[DataFrame],
    buckets: Sequence[DataFrame],
    hot_buckets: HotKeys,
    threshold: float,
) -> list[DataFrame]:
    """Split each hot bucket into sub-buckets by its labels' rarest trigrams (prefix filtering).

    With two labels' trigrams in the same order, only those from the first shared one onwards are
    `usable`. For similarity t, they must make up t of the larger label and 2t / (1 + t) of the
    smaller. So the first match lies in a short prefix; frequency order puts common trigrams last.
    """
    hot_labels = [
        side.join(hot_buckets.inside(members).select("id"), "id", "left_semi").select(
            "id", "row.label"
        )
        for side, members in zip(sides, buckets)
    ]
    prefixes = _rarest_trigrams(
        hot_labels[0].union(hot_labels[1]).distinct(), threshold
    )
    in_short_prefix = (
        col("usable") >= col("size") * (2 * threshold / (1 + threshold)) - _ROUNDING
    )

    def split_buckets(side: str, members: DataFrame) -> DataFrame:
        sub_buckets = (
            hot_buckets.inside(members)
            .join(prefixes, "id")
            .select("*", posexplode("rare").alias("place", "gram"))
            .withColumn("usable", col("size") - col("place"))
            .withColumn("smaller_side", explode(lit(list(_SIDES))))
            .filter(in_short_prefix | (col("smaller_side") != side))
            .withColumn("bucket", xxhash64("bucket", "gram", "smaller_side"))
        )
        return hot_buckets.outside(members).union(sub_buckets.select(members.columns))

    return [split_buckets(side, members) for side, members in zip(_SIDES, buckets)]


def _rarest_trigrams(labels: DataFrame, threshold: float) -> DataFrame:
    """Return each `id`'s `rare` trigrams, rarest first, up to the prefix length for `threshold`."""
    grams = labels.select("id", explode(trigrams(col("label"))).alias("gram"))
    frequencies = grams.groupBy("gram").agg(count("*").alias("frequency"))
    with_frequency = size_aware_lookup(grams, frequencies, ["gram"], "inner")
    sorted_grams = sort_array(collect_list(struct("frequency", "gram")))["gram"]
    prefix_length = count("*") - ceil(count("*") * threshold - _ROUNDING) + 1
    prefix = F.slice(sorted_grams, 1, prefix_length.cast("int")).alias("rare")
    return materialize(with_frequency.groupBy("id").agg(prefix), "rare-trigrams").rows
