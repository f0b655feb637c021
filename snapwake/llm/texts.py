"""Texts as numpy arrays of bytes and of words, for work inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 2 * 2**20

# What a row is taken to weigh besides its text, so that a slice of empty texts is bounded too.
_ROW_BYTES = 256

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def text_slices(
    texts: pa.Array, limit: int = SLICE_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Runs of whole texts of about `limit` bytes, with their rows. Null becomes empty.

    Working arrays are many times the size of their text, so this is what bounds a task's memory.
    """
    if not len(texts):
        return
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy() + _ROW_BYTES)
    cuts = np.flatnonzero(np.diff(ends // limit)) + 1
    for first, end in pairwise([0, *cuts.tolist(), len(texts)]):
        yield slice(first, end), texts[first:end]


def make_text_udf(
    compute: Callable[[pa.Array], pa.Array], returns: str, limit: int = SLICE_BYTES
) -> Callable[[Column | str], Column]:
    """A column function that applies `compute` to slices of texts, for one value per text."""

    def over_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute(part) for _, part in text_slices(texts, limit)]
        )

    return arrow_udf(over_slices, returns)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts or binaries without nulls, end to end, and the bounds of each."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths start when laid end to end, followed by where the last ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """For each element, the number of the run that it lies in."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of several ranges, one after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def segment_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """The sum of each run; 0 for an empty one."""
    sums = np.zeros(len(bounds) - 1, dtype)
    filled = np.diff(bounds) > 0
    sums[filled] = np.add.reduceat(values, bounds[:-1][filled], dtype=dtype)
    return sums


def to_list_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Each run as a list."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Each row of a matrix as a list."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Each run as the bytes of its values."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def mix_hash_bits(hashes: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values with their bits mixed, one to one."""
    for shift in (32, 29):
        hashes = (hashes ^ (hashes >> np.uint64(shift))) * _ODD_MULTIPLIER
    return hashes ^ (hashes >> np.uint64(32))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of `width` successive hashes, which depends on their order."""
    count = max(0, len(hashes) - width + 1)
    combined = np.zeros(count, np.uint64)
    for place in range(width):
        combined *= _ODD_MULTIPLIER
        combined += hashes[place : place + count]
    return combined


@dataclass(frozen=True)
class Words:
    """The words of some texts, which are the runs of anything but ASCII white space.

    Text `i` consists of the `distinct` words numbered `codes[bounds[i]:bounds[i + 1]]`.
    """

    distinct: list[bytes]
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> Words:
        """Split texts without nulls. `lower` turns A to Z, and nothing else, into small letters."""
        split = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
        pieces = split.flatten()
        # White space at either end of a text leaves an empty piece.
        real = pc.binary_length(pieces).to_numpy() > 0
        encoded = pc.dictionary_encode(pieces)
        return cls(
            encoded.dictionary.cast(pa.large_binary())
            .to_numpy(zero_copy_only=False)
            .tolist(),
            encoded.indices.to_numpy()[real],
            lengths_to_offsets(segment_sums(real, split.offsets.to_numpy(), np.int64)),
        )

    def distinct_hashes(self) -> np.ndarray:
        """An unsigned 64-bit hash of each distinct word."""
        return np.fromiter(map(xxhash.xxh3_64_intdigest, self.distinct), np.uint64)

    def hashes(self) -> np.ndarray:
        """The hash of every word, in order."""
        return self.distinct_hashes()[self.codes]
