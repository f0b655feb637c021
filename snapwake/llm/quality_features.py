"""Document-level text features for training quality models."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from snapwake.llm.texts import (
    Words,
    offsets_to_segment_ids,
    segment_sums,
    mix_hash_bits,
    text_bytes,
    window_hashes,
)

# ASCII character classes. The relative frequency of each class in a text is one feature.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "#*$%&|<>=^~{}[]\\",
    "!?",
    ".",
    ",;:",
    "\n",
)
_WORD_SUMMARY_COUNT = 8
_BYTE_BINS = 129
_WORD_BINS = 256

# Feature order: summary statistics, byte histogram, hashed word histogram.
SUMMARY_COUNT = _WORD_SUMMARY_COUNT + len(_CHARACTER_CLASSES)
FEATURE_COUNT = SUMMARY_COUNT + _BYTE_BINS + _WORD_BINS


def extract_quality_features(texts: pa.Array) -> np.ndarray:
    """Return one row of `FEATURE_COUNT` features per text, all 0 for an empty text."""
    data, byte_offsets = text_bytes(texts)
    byte_freqs = _normalized_histograms(
        np.minimum(data, _BYTE_BINS - 1), byte_offsets, _BYTE_BINS
    )
    class_freqs = [
        byte_freqs[:, list(chars.encode())].sum(axis=1) for chars in _CHARACTER_CLASSES
    ]
    words = Words.of(texts, lower=True)
    hashes = words.hashes()
    word_freqs = _normalized_histograms(
        (hashes % _WORD_BINS).astype(np.int64), words.bounds, _WORD_BINS
    )
    freq_features = np.sqrt(np.column_stack([*class_freqs, byte_freqs, word_freqs]))
    return np.column_stack([*_summarize_words(words, hashes), freq_features]).astype(
        np.float32
    )


def _normalized_histograms(
    bin_ids: np.ndarray, offsets: np.ndarray, n_bins: int
) -> np.ndarray:
    """Return the fraction of each text's elements that falls in each of `n_bins` bins."""
    sizes = np.diff(offsets)
    flat_indices = np.repeat(np.arange(len(sizes)) * n_bins, sizes) + bin_ids
    counts = np.bincount(flat_indices, minlength=len(sizes) * n_bins).reshape(
        -1, n_bins
    )
    return counts / np.maximum(sizes, 1)[:, None]


def _summarize_words(words: Words, hashes: np.ndarray) -> list[np.ndarray]:
    counts = np.diff(words.bounds)
    text_ids = offsets_to_segment_ids(words.bounds)
    lengths = np.fromiter(map(len, words.distinct), np.int64)[words.codes]

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return segment_sums(values, words.bounds) / np.maximum(counts, 1)

    def is_consecutive_duplicate(values: np.ndarray) -> np.ndarray:
        """Return a mask of values that equal the previous value in the same text."""
        mask = np.zeros(len(values), bool)
        mask[1:] = (values[1:] == values[:-1]) & (text_ids[1:] == text_ids[:-1])
        return mask

    def duplicate_ngram_ratio(n: int) -> np.ndarray:
        """Count each text's n-grams that repeat an earlier one and divide by its word count."""
        ngram_hashes = mix_hash_bits(window_hashes(hashes, n))
        ngram_text_ids = text_ids[: len(ngram_hashes)]
        in_same_text = ngram_text_ids == text_ids[n - 1 :]
        keys = np.sort(
            (ngram_text_ids << 44 | (ngram_hashes >> np.uint64(20)).astype(np.int64))[
                in_same_text
            ]
        )
        duplicate_text_ids = keys[1:][keys[1:] == keys[:-1]] >> 44
        return np.bincount(duplicate_text_ids, minlength=len(counts)) / np.maximum(
            counts, 1
        )

    return [
        np.log1p(counts),
        np.log1p(mean_per_text(lengths)),
        mean_per_text(lengths == 1),
        mean_per_text(lengths <= 3),
        mean_per_text(lengths > 15),
        mean_per_text(is_consecutive_duplicate(hashes)),
        duplicate_ngram_ratio(1),
        duplicate_ngram_ratio(3),
    ]
