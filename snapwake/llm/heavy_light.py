"""Size-aware join key generation for set similarity joins.

Based on Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees" (2018),
applied to prefix filtering. With shingles in a global order, rarest first, the prefixes of two
similar sets must share one shingle, or two if each prefix is extended by one.

- A light (small) set enumerates the two-element subsets of its prefix. This produces many keys but
  very few false-positive candidates.
- A heavy (large) set would have too many subsets, so it scans the inverted list of each shingle in
  its prefix instead.

The smaller set of a pair is indexed by its `index_keys`, and the larger matches it on one of its
`probe_keys`. No similar pair is missed, regardless of the light/heavy size boundary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    concat,
    flatten,
    greatest,
    least,
    lit,
    transform,
    when,
    xxhash64,
)

from snapwake.llm.shingles import SET_KEY

# Size limit for light sets, since all of a set's subsets must fit in one row.
_MAX_LIGHT_SET_SIZE = 1024

# Cost model, in units of shuffled keys: the number of inverted list entries scanned for the cost of
# one key, and a cap on entries scanned per list, rarely exceeded because scans stay within a tile.
_ENTRIES_PER_KEY = 8
_MAX_SCAN_LENGTH = 64


def filter_candidate_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Keep the sets with enough shared shingles to possibly match another set.

    Takes the output of `shared_shingles`. Returns the set key, `n_shared`, the shared `shingles`
    (the only ones that can appear in an intersection) and the `scan_cost` if treated as heavy.
    """

    def add_scan_cost(cost: Column, length: Column) -> Column:
        return cost + 1 + least(length, lit(_MAX_SCAN_LENGTH)) / _ENTRIES_PER_KEY

    list_lengths = F.slice("shared.holders", 1, _probe_prefix_length(percent))
    return sets.filter(col("n_shared") >= _min_overlap(percent)).select(
        *SET_KEY,
        "n_shared",
        col("shared.shingle").alias("shingles"),
        aggregate(list_lengths, lit(0.0), add_scan_cost).alias("scan_cost"),
    )


def find_optimal_boundary(sets: DataFrame, percent: int) -> int:
    """Return the light-set size limit that minimizes the cost of subset keys and list scans."""
    prefix_length = _probe_prefix_length(percent).cast("double")
    saving = col("scan_cost") - prefix_length * (prefix_length + 1) / 2
    eligible_sets = sets.filter(_is_light(percent, _MAX_LIGHT_SET_SIZE))
    best_boundary = 0
    best_saving = 0.0
    total_saving = 0.0
    for size, size_saving in sorted(
        eligible_sets.groupBy("n_shingles").agg(F.sum(saving)).collect()
    ):
        total_saving += size_saving
        if total_saving > best_saving:
            best_boundary, best_saving = size, total_saving
    return best_boundary


def with_join_keys(sets: DataFrame, percent: int, boundary: int) -> DataFrame:
    """Add `index_keys` and `probe_keys`, treating sets of up to `boundary` shingles as light."""
    is_light = _is_light(percent, boundary)
    size = col("n_shingles")
    can_match_heavy = 100 * size >= percent * (boundary + 1)
    index_length = _index_prefix_length(percent)
    probe_length = _probe_prefix_length(percent)
    index_keys = concat(
        _prefix_subsets(when(size <= boundary, index_length + 1).otherwise(0)),
        _prefix(when(~is_light | can_match_heavy, index_length).otherwise(0)),
    )
    probe_keys = when(is_light, _prefix_subsets(probe_length + 1)).otherwise(
        _prefix(probe_length)
    )
    return sets.withColumns({"index_keys": index_keys, "probe_keys": probe_keys})


def _is_light(percent: int, boundary: int) -> Column:
    return (col("n_shingles") <= boundary) & (_min_overlap(percent) >= 2)


def _min_overlap(percent: int) -> Column:
    """Return the minimum number of shingles a set must share with any match."""
    return ceil(col("n_shingles") * percent / 100)


def _probe_prefix_length(percent: int) -> Column:
    return _prefix_length(_min_overlap(percent))


def _index_prefix_length(percent: int) -> Column:
    """Return the index prefix length. It is shorter than the probe prefix, because matching a set
    of equal or larger size requires more overlap."""
    return _prefix_length(ceil(col("n_shingles") * (2 * percent) / (100 + percent)))


def _prefix_length(overlap: Column) -> Column:
    return greatest(col("n_shared") - overlap + 1, lit(0)).cast("int")


def _prefix(length: Column) -> Column:
    return F.slice("shingles", 1, length)


def _prefix_subsets(length: Column) -> Column:
    def hash_with_preceding(shingle: Column, index: Column) -> Column:
        return transform(_prefix(index), lambda preceding: xxhash64(preceding, shingle))

    return flatten(transform(_prefix(length), hash_with_preceding))
