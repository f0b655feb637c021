"""Per-language text likelihoods from a naive Bayes model over the byte trigrams of words."""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    lit,
    lower,
    octet_length,
    regexp_extract,
    when,
)

from snapwake.llm.texts import (
    matrix_to_list_array,
    segment_sums,
    text_bytes,
    make_text_udf,
    text_slices,
)

# Language code for "undetermined". Its profile is a uniform distribution over trigrams.
UNDETERMINED = "und"

_HASH_BUCKETS = 2**16

# Fraction of a language's probability mass that is spread uniformly to cover unseen trigrams.
_SMOOTHING = 0.1

# Trigrams are not independent: each byte appears in three of them, and long texts repeat words. The
# effective sample size of a text is therefore a third of its trigram count, capped at this value.
_MAX_OBSERVATIONS = 40


def primary_language(tag: Column | str) -> Column:
    """Return the lowercased primary subtag of a tag such as `en-GB`, or null if there is none."""
    code = regexp_extract(lower(tag), r"^\s*([a-z]{2,3})(?:[-_,\s]|$)", 1)
    return when(~code.isin("", UNDETERMINED), code)


@dataclass(frozen=True)
class LanguageProfiles:
    """Log-probabilities of each trigram hash bucket, per language.

    `languages` lists `und` first. Bucket 0 collects trigrams that are not centred on a letter and
    contributes 0 to the score. `usual_fits` holds the mean log-probability of each language's own
    training trigrams.
    """

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    usual_fits: np.ndarray

    @classmethod
    def train(cls, docs: DataFrame, min_letters: int = 1_000) -> LanguageProfiles:
        """Train profiles on the `text` trigram counts of all rows that declare a `lang`.

        Every language with at least `min_letters` letter bytes gets a profile, regardless of its
        share of the corpus. If no language qualifies, every text is undetermined.
        """
        labelled_df = docs.select(
            primary_language("lang").alias("lang"), "text"
        ).dropna(subset="lang")
        sizes = labelled_df.groupBy("lang").agg(F.sum(octet_length("text"))).collect()
        languages = sorted(code for code, size in sizes if (size or 0) >= min_letters)
        partial_counts_df = labelled_df.filter(col("lang").isin(languages)).mapInArrow(
            _count_trigrams, "lang string, cell long, count long"
        )
        lang_index = array_position(lit(languages).cast("array<string>"), col("lang"))
        counts_table = (
            partial_counts_df.groupBy(lang_index, "cell").agg(F.sum("count")).toArrow()
        )
        lang_indices, buckets, bucket_counts = (
            column.to_numpy() for column in counts_table.columns
        )

        counts = np.zeros((1 + len(languages), _HASH_BUCKETS))
        counts[lang_indices, buckets] = bucket_counts
        has_min_letters = counts[1:].sum(axis=1) >= min_letters
        languages = list(compress(languages, has_min_letters))
        counts = counts[np.append(True, has_min_letters)]
        frequencies = counts / counts.sum(axis=1, keepdims=True).clip(1)
        log_probabilities = np.log(
            (1 - _SMOOTHING) * frequencies + _SMOOTHING / _HASH_BUCKETS
        )
        log_probabilities[0] = -np.log(_HASH_BUCKETS)
        log_probabilities[:, 0] = 0
        mean_log_probs = (frequencies * log_probabilities).sum(axis=1)
        return cls(
            (UNDETERMINED, *languages),
            log_probabilities.astype(np.float32),
            mean_log_probs,
        )

    def evidence(self, text: Column | str) -> Column:
        """Return a struct with the text's `n_letters` (in bytes) and `likelihoods` (summing to 1).

        The `unprofiled` field is the likelihood, on the same scale, of a language with no profile.
        Its log-probability is assumed to be halfway between uniform and the closest profile's mean,
        so it outscores a profile that is merely similar, but not that of the text's true language.
        """
        return_type = (
            "struct<n_letters: long, likelihoods: array<double>, unprofiled: double>"
        )
        return make_text_udf(self._weigh, return_type)(text)

    def _weigh(self, texts: pa.Array) -> pa.Array:
        buckets, offsets = _hash_trigrams(texts)
        n_letters = segment_sums(buckets > 0, offsets, np.int64)
        log_likelihoods = [
            segment_sums(row.take(buckets), offsets) for row in self.log_probabilities
        ]
        temperatures = np.maximum(3, n_letters / _MAX_OBSERVATIONS)
        logits = np.column_stack(log_likelihoods) / temperatures[:, None]
        log_normalizers = np.logaddexp.reduce(logits, axis=1)
        likelihoods = matrix_to_list_array(np.exp(logits - log_normalizers[:, None]))
        unprofiled = np.zeros(len(texts))
        if len(self.languages) > 1:
            unprofiled_log_probs = (
                self.usual_fits[1:][logits[:, 1:].argmax(axis=1)]
                - np.log(_HASH_BUCKETS)
            ) / 2
            unprofiled = np.exp(
                unprofiled_log_probs * n_letters / temperatures - log_normalizers
            )
        fields = {
            "n_letters": n_letters,
            "likelihoods": likelihoods,
            "unprofiled": unprofiled,
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(_HASH_BUCKETS, np.int64))
    for batch in batches:
        for code in batch["lang"].unique().to_pylist():
            for _, texts in text_slices(
                batch["text"].filter(pc.equal(batch["lang"], code))
            ):
                counts[code] += np.bincount(
                    _hash_trigrams(texts)[0], minlength=_HASH_BUCKETS
                )
    for code, bucket_counts in counts.items():
        buckets = np.flatnonzero(bucket_counts[1:]) + 1
        lang = pa.repeat(code, len(buckets))
        yield pa.record_batch(
            {"lang": lang, "cell": buckets, "count": bucket_counts[buckets]}
        )


def _build_case_fold_table() -> bytes:
    """Map ASCII letters to lowercase and other ASCII to 0. Non-ASCII bytes count as letters."""
    letters = string.ascii_letters.encode()
    return bytes(
        byte if byte > 127 or byte in letters else 0 for byte in range(256)
    ).lower()


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each byte, and each text's offsets."""
    data, offsets = text_bytes(texts)
    padded = np.insert(data, np.append(offsets, offsets[-1]), 0)
    folded = np.frombuffer(
        padded.tobytes().translate(_build_case_fold_table()), np.uint8
    ).astype(np.uint32)
    trigrams = folded[:-2] << 16 | folded[1:-1] << 8 | folded[2:]
    buckets = np.maximum(trigrams * np.uint32(0x9E3779B1) >> 16, 1) * (folded[1:-1] > 0)
    return buckets.astype(np.intp), offsets + np.arange(len(offsets))
