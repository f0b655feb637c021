"""Exact top-k inner product search using vector approximation files (VA-files).

Follows Weber, Schek and Blott (VLDB 1998). Each component is quantized to the index of the cell
that contains it. Scanning these cells gives a lower and an upper bound on every score. Exact
vectors are then read in order of decreasing upper bound (increasing minimum distance) until no
remaining vector can enter the top k.

Vectors and queries are both partitioned into bounded-size blocks. Each task searches one VA-file
for one block of queries, so nothing is broadcast and duplicate vectors do not cause skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from snapwake.llm.frames import stored
from snapwake.sources.scratch import ScratchTable, materialize

# Scores fit in 64 bits for vectors whose squared norm is below this limit.
_MAX_SQUARED_LENGTH = 9e18

# Bounds are widened by this fraction of their terms' magnitude, far more than any rounding error.
_ROUNDING_TOLERANCE = 1e-9

_BOUNDS_PER_BATCH = 2**21
_INITIAL_READS = 16


def to_fixed_point(vector: Column | str, scale: int) -> Column:
    """Convert each component x to floor(scale * x). Null and non-finite components become null."""

    def convert(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < math.inf, floor(scaled))

    return transform(vector, convert)


@dataclass(frozen=True)
class VectorIndex:
    """An index with one VA-file per row of `files`, keyed by a zero-based `block` id."""

    files: DataFrame
    blocks: int

    @classmethod
    def build(
        cls, vectors: DataFrame, bits: int = 6, block_values: int = 2**21
    ) -> VectorIndex:
        """Index all rows of `vec_id` and integer `vector`, quantized to `bits` per component.

        A block holds up to about `block_values` components. Rows are dropped if the id, the vector
        or any component is null, or if the norm is so large that scores could overflow 64 bits.
        Rows are deduplicated by id, keeping the smallest vector. Vectors with fewer dimensions are
        zero-padded.
        """
        if not 1 <= bits <= 8:
            raise ValueError("bits must be from 1 to 8")

        def build_va_file(rows: pa.Table) -> pa.Table:
            arrays = vars(
                ApproximationFile.of(
                    rows["vec_id"].to_numpy(), _to_padded_matrix(rows), bits
                )
            )
            columns = {name: [array.tobytes()] for name, array in arrays.items()}
            return pa.table({"block": rows["block"][:1], **columns})

        valid_vectors = _materialize_valid_vectors(vectors)
        parallelism = vectors.sparkSession.sparkContext.defaultParallelism
        num_blocks = max(parallelism, _block_count(valid_vectors, block_values))
        schema = "block int, ids binary, cells binary, lows binary, highs binary, exact binary"
        with_block_id = valid_vectors.rows.withColumn(
            "block", _block_id("vec_id", num_blocks)
        )
        files = with_block_id.groupBy("block").applyInArrow(build_va_file, schema)
        return cls(stored(files, "approximations"), num_blocks)

    def search(
        self, queries: DataFrame, k: int, block_values: int = 2**20
    ) -> DataFrame:
        """Return each query's top `k` matches by inner product, or all if there are fewer.

        `queries` follows the same schema and rules as in `build`; a query never matches its own id.
        Returns `query_id`, one-based `rank`, `vec_id` and `score`. Ties go to the smaller id.
        """
        if k < 1:
            raise ValueError("k must be at least 1")

        def search_block(query_rows: pa.Table, files: pa.Table) -> pa.Table:
            matches = [np.empty((0, 3), np.int64)]
            if len(query_rows) and len(files):
                va_file = ApproximationFile.from_row(files.to_pylist()[0])
                matches += va_file.search(
                    query_rows["vec_id"].to_numpy(), _to_padded_matrix(query_rows), k
                )
            return pa.table(
                list(np.concatenate(matches).T), ["query_id", "vec_id", "score"]
            )

        valid_queries = _materialize_valid_vectors(queries)
        num_query_blocks = _block_count(valid_queries, block_values)
        tiled_queries = valid_queries.rows.withColumn(
            "query_block", _block_id("vec_id", num_query_blocks)
        )
        tiled_queries = tiled_queries.withColumn(
            "block", _explode_block_ids(self.blocks)
        )
        tiled_files = self.files.withColumn(
            "query_block", _explode_block_ids(num_query_blocks)
        )
        tile_key = ["query_block", "block"]
        # Tiles are small but compute-heavy, so set the partition count to prevent AQE coalescing.
        num_partitions = max(self.blocks, num_query_blocks) * 2
        grouped = [
            df.repartition(num_partitions, *tile_key).groupBy(*tile_key)
            for df in (tiled_queries, tiled_files)
        ]
        schema = "query_id long, vec_id long, score long"
        local_top_k = grouped[0].cogroup(grouped[1]).applyInArrow(search_block, schema)
        score_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        rank = row_number().over(score_window)
        ranked = local_top_k.select("query_id", rank.alias("rank"), "vec_id", "score")
        return ranked.filter(col("rank") <= k)


def _materialize_valid_vectors(vectors: DataFrame) -> ScratchTable:
    rows = vectors.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    valid_rows = rows.filter(
        col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_LENGTH)
    )
    deduplicated = valid_rows.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    return materialize(deduplicated, "vectors", width=F.max(size("vector")))


def _block_count(vectors: ScratchTable, block_values: int) -> int:
    return max(
        1,
        math.ceil(vectors.row_count * (vectors.measures["width"] or 1) / block_values),
    )


def _block_id(key: str, num_blocks: int) -> Column:
    return pmod(xxhash64(key), lit(num_blocks)).cast("int")


def _explode_block_ids(num_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(num_blocks - 1)))


def _to_padded_matrix(rows: pa.Table) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded to a common width of at least 1."""
    vectors = rows["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), max(1, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


@dataclass(frozen=True)
class ApproximationFile:
    """VA-file for one block of vectors. Component `d` of vector `i` has the value `exact[i, d]` and
    lies in cell `c = cells[i, d]`, which spans `lows[c, d]` to `highs[c, d]`."""

    ids: np.ndarray
    cells: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    exact: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray, bits: int) -> ApproximationFile:
        """Build a VA-file by quantizing each dimension into equal-frequency cells."""
        num_cells = min(2**bits, len(ids))
        order = np.argsort(vectors, axis=0)
        sorted_values = np.take_along_axis(vectors, order, axis=0)
        cell_by_rank = np.arange(len(ids)) * num_cells // len(ids)
        cells = np.empty(vectors.shape, np.uint8)
        np.put_along_axis(cells, order, cell_by_rank[:, None], axis=0)
        edges = np.searchsorted(cell_by_rank, np.arange(num_cells + 1))
        return cls(
            ids, cells, sorted_values[edges[:-1]], sorted_values[edges[1:] - 1], vectors
        )

    @classmethod
    def from_row(cls, row: dict) -> ApproximationFile:
        """Deserialize a VA-file from a row of the index."""
        ids = np.frombuffer(row["ids"], np.int64)
        cells = np.frombuffer(row["cells"], np.uint8).reshape(len(ids), -1)
        arrays = (
            np.frombuffer(row[name], np.int64) for name in ("lows", "highs", "exact")
        )
        return cls(ids, cells, *(array.reshape(-1, cells.shape[1]) for array in arrays))

    def bounds(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, yield the lower and upper score bounds implied by each vector's cells."""
        lows, highs = (
            np.take_along_axis(edge.astype(float), self.cells, axis=0)
            for edge in (self.lows, self.highs)
        )
        centers = (lows + highs) / 2
        radii = (highs - lows) / 2 + _ROUNDING_TOLERANCE * (
            np.abs(lows) + np.abs(highs)
        )
        batch_size = max(1, _BOUNDS_PER_BATCH // len(self.ids))
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size].astype(float)
            for estimate, max_error in zip(batch @ centers.T, np.abs(batch) @ radii.T):
                yield estimate - max_error, estimate + max_error

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[np.ndarray]:
        """Yield each query's top `k` matches as rows of query id, vector id and score."""
        width = self.cells.shape[1]
        queries = np.pad(
            queries[:, :width], [(0, 0), (0, max(0, width - queries.shape[1]))]
        )
        for query_id, query, (lower_bounds, upper_bounds) in zip(
            query_ids, queries, self.bounds(queries)
        ):
            is_candidate = self.ids != query_id
            if is_candidate.sum() > k:
                is_candidate &= (
                    upper_bounds >= np.partition(lower_bounds[is_candidate], -k)[-k]
                )
            ids, scores = self._refine(
                query, np.flatnonzero(is_candidate), upper_bounds, k
            )
            yield np.column_stack([np.full(len(ids), query_id), ids, scores])

    def _refine(
        self,
        query: np.ndarray,
        candidates: np.ndarray,
        upper_bounds: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute exact scores in order of decreasing upper bound until the top `k` is final."""
        remaining = candidates[np.argsort(-upper_bounds[candidates])]
        ids = scores = np.empty(0, np.int64)
        batch_size = _INITIAL_READS
        while len(remaining) and (
            len(scores) < k or upper_bounds[remaining[0]] >= scores[-1]
        ):
            batch = remaining[:batch_size]
            remaining = remaining[batch_size:]
            batch_size = batch_size * 2
            ids = np.concatenate([ids, self.ids[batch]])
            scores = np.concatenate([scores, self.exact[batch] @ query])
            top_k = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_k], scores[top_k]
        return ids, scores
