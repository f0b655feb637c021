"""Compare sets that share keys in bounded-size tiles, without materializing candidate pairs.

Posting lists with the same minimum indexed node form a block (`area`), so a set is shuffled once
per block rather than once per key. Each row of `places` assigns a set (`node`) to a block as
`indexed`, `probing` or both. Blocks are split into tiles, and one task scans each tile's postings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    explode,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from snapwake.llm.frames import stored
from snapwake.llm.texts import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
)

# A set uses one unit of tile capacity per this many shingles, rounded up.
_SHINGLES_PER_UNIT = 2048

_ROLES = ["indexed", "probing"]


def assign_blocks(sets: DataFrame, percent: int) -> DataFrame:
    """Assign sets with keys to blocks, returning `area`, `node`, `indexed`, `probing` and `units`."""
    node, size, indexed, probing = map(col, ("node", "n_shingles", *_ROLES))
    postings = sets.select(
        node,
        size,
        ceil(col("n_shared") / _SHINGLES_PER_UNIT).alias("units"),
        posexplode(array("index_keys", "probe_keys")).alias("role", "keys"),
    ).select(
        node,
        size,
        "units",
        (col("role") == 0).alias("indexed"),
        (col("role") == 1).alias("probing"),
        explode("keys").alias("key"),
    )
    key_stats = postings.groupBy("key").agg(
        F.min(when(indexed, node)).alias("area"),
        F.min(when(indexed, size)).alias("smallest"),
        F.max(when(indexed, size)).alias("largest"),
        ((F.min(node) < F.max(node)) & F.max(probing)).alias("meets"),
    )
    candidate_keys = stored(
        key_stats.filter(col("meets") & col("area").isNotNull()), "lists"
    )
    in_size_range = (size >= col("smallest")) & (percent * size <= 100 * col("largest"))
    candidates = postings.join(candidate_keys, "key").filter(indexed | in_size_range)
    return candidates.groupBy("area", "node", "units").agg(
        *(F.max(r).alias(r) for r in _ROLES)
    )


def find_oversized_blocks(places: DataFrame, room: int) -> DataFrame:
    """Return the blocks that exceed `room` units, with the number of `parts` to split each into."""
    num_parts = ceil(F.sum("units") / room).alias("parts")
    return places.groupBy("area").agg(num_parts).filter(col("parts") > 1)


def assign_overlapping_tiles(
    places: DataFrame, oversized_blocks: DataFrame
) -> DataFrame:
    """Use one tile per regular block, and hash each set of an oversized block to up to two tiles.

    This takes linear work but does not compare every pair. Near-duplicates are still connected
    within each tile, and across tiles through the sets that the tiles share.
    """
    num_parts = coalesce("parts", lit(1))
    tile_ids = (
        pmod(xxhash64("area", "node", lit(salt)), num_parts) for salt in range(2)
    )
    tile = explode(array_distinct(array(*tile_ids))).alias("tile")
    return places.join(oversized_blocks, "area", "left").select(
        "area", tile, "node", col("node").alias("group"), *_ROLES
    )


def reblock_unresolved(places: DataFrame) -> DataFrame:
    """Reblock sets labeled with a `group` to skip comparisons within each block's largest group.

    Each block is split in two: one indexes the other groups and is probed by all groups, and one
    indexes the largest group and is probed by the others. A single-group block yields no pairs.
    """
    sizes = places.groupBy("area", "group").agg(F.sum("units").alias("units"))
    largest = sizes.groupBy("area").agg(
        F.max(struct("units", "group"))["group"].alias("main")
    )
    in_largest, indexed, probing = col("group") == col("main"), *map(col, _ROLES)
    sub_block_roles = [
        (indexed & ~in_largest, probing),
        (indexed & in_largest, probing & ~in_largest),
    ]
    sub_blocks = [
        struct(
            (col("area") * 2 + i).alias("area"),
            is_indexed.alias("indexed"),
            is_probing.alias("probing"),
        )
        for i, (is_indexed, is_probing) in enumerate(sub_block_roles)
    ]
    with_largest = places.join(stored(largest, "areas"), "area")
    return with_largest.select("node", "group", "units", inline(array(*sub_blocks)))


def complete_tiles(places: DataFrame, room: int) -> DataFrame:
    """Assign tiles so that every (indexed, probing) pair in a block occurs in exactly one tile."""
    dims = [ceil(F.sum(when(col(r), col("units"))) / room) for r in _ROLES]
    grids = (
        places.groupBy("area")
        .agg(dims[0].alias("rows"), dims[1].alias("columns"))
        .dropna()
    )
    by_role = places.join(stored(grids, "areas"), "area").select(
        "*", posexplode(array(*_ROLES)).alias("side", "taken")
    )
    rows = col("rows")
    columns = col("columns")
    indexed = col("side") == 0
    row, column = (pmod(xxhash64("node"), count) for count in (rows, columns))
    row_tiles = sequence(row * columns, (row + 1) * columns - 1)
    column_tiles = sequence(column, rows * columns - 1, columns)
    return by_role.filter("taken").select(
        "area",
        explode(when(indexed, row_tiles).otherwise(column_tiles)).alias("tile"),
        "node",
        "group",
        indexed.alias("indexed"),
        (~indexed).alias("probing"),
    )


class Tile:
    """The sets of one tile, with an inverted index over those marked `indexed`."""

    def __init__(self, rows: pa.Table, percent: int):
        self._percent = percent
        self._nodes, self._given_groups, self._sizes, indexed, self._probing = (
            rows[name].to_numpy() for name in ("node", "group", "n_shingles", *_ROLES)
        )
        self._groups = self._given_groups.copy()
        self._shingles, self._shingle_bounds = _flatten_lists(rows["shingles"])
        self._probes, self._probe_bounds = _flatten_lists(rows["probe_keys"])
        keys, key_offsets = _flatten_lists(rows["index_keys"])
        row_ids = offsets_to_segment_ids(key_offsets)
        keys = keys[indexed[row_ids]]
        row_ids = row_ids[indexed[row_ids]]
        order = np.argsort(keys)
        self._keys = keys[order]
        self._listed = row_ids[order]

    def links(self) -> pa.Table:
        """Return every similar pair as `source` and `target` nodes, with the intersection size."""
        edges = [np.empty((0, 3), np.int64)]
        for row, candidates in self._candidates():
            matches, overlaps = self._verify(row, candidates)
            source = np.full(len(matches), self._nodes[row])
            edges.append(np.column_stack([source, self._nodes[matches], overlaps]))
        return pa.table(list(np.concatenate(edges).T), ["source", "target", "overlap"])

    def merges(self) -> pa.Table:
        """Map each relabeled group (`source`) to its connected component's minimum id (`target`).

        Already connected sets are not compared, so near-duplicates cost one comparison each.
        """
        groups = self._groups
        for row, candidates in self._candidates():
            batch_size = 1
            while len(candidates):
                matches, _ = self._verify(row, candidates[:batch_size])
                if len(matches):
                    connected_groups = groups[np.append(matches, row)]
                    groups[np.isin(groups, connected_groups)] = connected_groups.min()
                remaining = candidates[batch_size:]
                candidates = remaining[groups[remaining] != groups[row]]
                batch_size = batch_size * 4
        changed = groups != self._given_groups
        return pa.table(
            {"source": self._given_groups[changed], "target": groups[changed]}
        )

    def _candidates(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each probing set's index hits that are in other groups and pass the size filter."""
        for row in np.flatnonzero(self._probing):
            size = self._sizes[row]
            eligible = (self._sizes <= size) & (
                100 * self._sizes >= self._percent * size
            )
            eligible &= self._groups != self._groups[row]
            if eligible.any():
                keys = self._probes[
                    self._probe_bounds[row] : self._probe_bounds[row + 1]
                ]
                starts, ends = (
                    self._keys.searchsorted(keys, side) for side in ("left", "right")
                )
                shares_key = np.zeros(len(eligible), bool)
                shares_key[self._listed[concat_ranges(starts, ends - starts)]] = True
                yield row, np.flatnonzero(shares_key & eligible)

    def _verify(
        self, row: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidates that meet the Jaccard threshold, with their intersection sizes."""
        offsets = self._shingle_bounds
        probe_shingles = np.sort(self._shingles[offsets[row] : offsets[row + 1]])
        lengths = offsets[candidates + 1] - offsets[candidates]
        candidate_shingles = self._shingles[concat_ranges(offsets[candidates], lengths)]
        hits = (
            probe_shingles.take(
                probe_shingles.searchsorted(candidate_shingles), mode="clip"
            )
            == candidate_shingles
        )
        overlaps = segment_sums(hits, lengths_to_offsets(lengths), np.int64)
        unions = self._sizes[row] + self._sizes[candidates] - overlaps
        is_similar = 100 * overlaps >= self._percent * unions
        return candidates[is_similar], overlaps[is_similar]


def _flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    lists = lists.combine_chunks()
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )
