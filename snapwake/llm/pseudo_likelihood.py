"""Score documents by masked pseudo-likelihood (Salazar et al., "Masked Language Model Scoring").

Each word is masked in turn and predicted from its left and right context, and the log-probabilities
are summed. The model is trained on the corpus itself, using exact word counts and every word of
every distinct text. Training is data-parallel: each task trains on its own partition, and the
parameters are averaged after each pass.

The network predicts frequent words directly and rare words by length class. Within a class, a rare
word's probability is proportional to its count. The word counts grow with the corpus, so they are
stored in a table and joined. The highest counts are also shipped to the tasks, so most words skip
the join. The model stores its tokenized training texts and reuses them for scoring.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    exp,
    explode,
    lit,
    log,
    pmod,
    struct,
    try_divide,
    xxhash64,
)

from snapwake.llm.frames import (
    join_lookup,
    make_unique_column_name,
    stored,
    with_struct_fields,
)
from snapwake.llm.texts import (
    Words,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
    text_bytes,
    make_text_udf,
    text_slices,
)
from snapwake.llm.window_network import Trainer, WindowNetwork
from snapwake.sources.scratch import ScratchTable, materialize, materialize_result

_TOKEN_TYPE = np.dtype("<u2")

# Rare (out-of-vocabulary) words are bucketed by length in bytes, capped at this value.
_RARE_LENGTHS = 24

# As context, a rare word is represented by its length class and the hash bucket of its suffix.
_ENDING_BYTES = 3
_ENDING_CELLS = 512

# Maximum number of word counts shipped to tasks, at 16 bytes each. The rest are joined.
_CARRIED_WORDS = 2**19

_SLICE_BYTES = 4 * 2**20
_TOKEN_SLICE_BYTES = 2**20
_TEXTS_SHUFFLED_TOGETHER = 2_048
_AVERAGED_AT_ONCE = 2**15


@dataclass(frozen=True)
class ModelSettings:
    """Hyperparameters for a model with `reach` context words per side and `vocabulary` words.

    Training runs for one epoch over the distinct texts, split into `passes` over disjoint
    subsets. Each pass uses one task per `windows_per_task` windows, up to `max_tasks`. Beyond
    that limit, each task processes more windows.
    """

    vocabulary: int = 8_192
    reach: int = 2
    embedding: int = 16
    hidden: int = 32
    passes: int = 3
    batch_size: int = 2_048
    learning_rate: float = 0.01
    windows_per_task: int = 500_000
    max_tasks: int = 2_000
    seed: int = 0

    def __post_init__(self):
        if not 0 <= self.vocabulary < np.iinfo(_TOKEN_TYPE).max - _RARE_LENGTHS:
            raise ValueError("the vocabulary must fit into 16 bits")


@dataclass(frozen=True)
class Lexicon:
    """Model vocabulary: one entry per frequent word hash, then one per rare-word length class.

    `counts` holds the number of occurrences of each entry.
    """

    frequent: np.ndarray
    counts: np.ndarray

    @property
    def tokens(self) -> np.ndarray:
        """The token ID of each entry, which is its rank by descending count."""
        return np.argsort(np.argsort(-self.counts, kind="stable"))

    @property
    def variants(self) -> np.ndarray:
        """Each length class's token ID, repeated per suffix bucket that fits in the token dtype."""
        max_buckets = (np.iinfo(_TOKEN_TYPE).max - len(self.counts)) // _RARE_LENGTHS
        return np.repeat(
            self.tokens[len(self.frequent) :], min(max_buckets, _ENDING_CELLS)
        )

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the network input ID and lexicon entry of each word."""
        input_ids, entries, _ = self.look_up(words)
        return input_ids.take(words.codes), entries.take(words.codes)

    def look_up(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the network input ID, lexicon entry and hash of each distinct word."""
        hashes = words.distinct_hashes().view(np.int64)
        vocab_indices = (
            pc.index_in(hashes, pa.array(self.frequent)).fill_null(-1).to_numpy()
        )
        word_bytes = _distinct_words_to_arrow(words)
        lengths = _length_classes(word_bytes)
        entries = np.where(
            vocab_indices >= 0, vocab_indices, len(self.frequent) + lengths
        )
        input_ids = self.tokens[entries]
        if n_buckets := len(self.variants) // _RARE_LENGTHS:
            variants = (
                len(self.counts)
                + 1
                + lengths * n_buckets
                + _hash_suffixes(word_bytes) % n_buckets
            )
            input_ids = np.where(vocab_indices >= 0, input_ids, variants)
        return input_ids.astype(_TOKEN_TYPE), entries, hashes

    def windows(self, words: Words, reach: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the context window and lexicon entry of each word."""
        tokens, entries = self.encode(words)
        return (
            _build_context_windows(tokens, words.bounds, reach, len(self.counts)),
            entries,
        )


@dataclass(frozen=True)
class CommonWords:
    """The sorted `hashes` and the `counts` of all words seen more than `threshold` times."""

    threshold: int
    hashes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, words: DataFrame, limit: int) -> CommonWords:
        """Collect up to `limit` of the most frequent words that occur more than once."""
        # A corpus of N words has fewer than sqrt(2N) distinct counts, so this is safe to collect.
        histogram_df = (
            words.filter(col("count") > 1)
            .groupBy("count")
            .agg(count("*").alias("size"))
        )
        counts, sizes = (
            np.array(sorted(histogram_df.collect())[::-1], np.int64).reshape(-1, 2).T
        )
        threshold = int(counts[np.cumsum(sizes) > limit].max(initial=1))
        common = words.filter(col("count") > threshold).toArrow().sort_by("word")
        return cls(threshold, common["word"].to_numpy(), common["count"].to_numpy())

    def counts_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the count for each word hash, or 0 if it is not a common word."""
        counts = np.zeros(len(hashes), np.int64)
        if len(self.hashes):
            order = np.argsort(hashes)
            indices = self.hashes[:-1].searchsorted(hashes[order])
            counts[order] = np.where(
                self.hashes[indices] == hashes[order], self.counts[indices], 0
            )
        return counts


@dataclass(frozen=True)
class MaskedModel:
    """A trained network with its lexicon, the corpus word counts (`word`, `count`), and the
    deduplicated, tokenized training `texts`."""

    lexicon: Lexicon
    network: WindowNetwork
    reach: int
    words: DataFrame
    common: CommonWords
    texts: ScratchTable

    def measure(self, text: Column | str) -> Column:
        """Return a struct of the full text's `n_tokens`, the hashes of its `rare` words missing
        from `common`, and `floor`, its log-likelihood assuming a count of 1 for those words.
        """
        return_type = "struct<n_tokens: long, floor: double, rare: array<long>>"
        score_fn = partial(
            _score_batch, self.lexicon, self.common, self.network, self.reach
        )
        return make_text_udf(score_fn, return_type, _SLICE_BYTES)(text)


def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Add the `n_tokens`, `log_likelihood` and `perplexity` of `text` to every row of `docs`.

    Tokens are words with ASCII letters lowercased. A text with no tokens, including a null text,
    has a log-likelihood of 0 and a null perplexity. Each text is scored independently, and unseen
    words are given a count of 1.
    """
    score_col = make_unique_column_name(docs, "_score")
    scores_df = materialize_result(
        "scores", _score_texts, docs.sparkSession, docs, model
    ).rows
    scored_df = with_struct_fields(
        join_lookup(docs, xxhash64("text"), scores_df, score_col), col(score_col)
    ).drop(score_col)
    mean_log_prob = try_divide("log_likelihood", "n_tokens")
    return scored_df.withColumn("perplexity", exp(-mean_log_prob))


def train_masked_model(
    docs: DataFrame, settings: ModelSettings = ModelSettings()
) -> MaskedModel:
    """Train a model on `text`. Duplicates add to the word counts but are trained on only once.

    If the corpus has no words, all word lengths are equally likely. The model's word and text
    tables live until the caller's `scratch_scope` exits or, without one, the application ends.
    """
    partial_counts_df = docs.select("text").mapInArrow(
        _count_words, "word long, length int, count long"
    )
    words = stored(
        partial_counts_df.groupBy("word", "length").agg(F.sum("count").alias("count")),
        "words",
    )
    lexicon = _build_lexicon(words, settings.vocabulary)
    common = CommonWords.of(words, _CARRIED_WORDS)
    counts = np.sort(lexicon.counts)[::-1]
    shape = settings.reach, settings.embedding, settings.hidden
    network = WindowNetwork.untrained(counts, *shape, settings.seed, lexicon.variants)

    return_type = "struct<tokens: binary, shares: double, rare: array<long>>"
    encode_udf = make_text_udf(
        partial(_encode, lexicon, common), return_type, _SLICE_BYTES
    )
    encoded_df = with_struct_fields(_add_text_hash_key(docs), encode_udf("text")).drop(
        "text"
    )
    deduplicated_df = encoded_df.dropDuplicates(["key", "tokens"])
    texts = materialize(deduplicated_df, "tokens", size=F.sum(F.length("tokens")))

    n_windows = (texts.measures["size"] or 0) / _TOKEN_TYPE.itemsize
    n_tasks = math.ceil(n_windows / settings.passes / settings.windows_per_task)
    examples_df = texts.rows.select(col("key").alias("draw"), "tokens")
    for pass_index in range(settings.passes if n_windows else 0):
        pass_df = examples_df.filter(pmod("draw", lit(settings.passes)) == pass_index)
        pass_settings = replace(
            settings, learning_rate=settings.learning_rate / (1 + pass_index)
        )
        network = _train_pass(
            pass_df, min(n_tasks, settings.max_tasks), network, pass_settings
        )
    return MaskedModel(
        lexicon, network, settings.reach, words.drop("length"), common, texts
    )


def _add_text_hash_key(docs: DataFrame) -> DataFrame:
    return docs.select(xxhash64("text").alias("key"), "text")


def _score_texts(spark: SparkSession, docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Build a lookup table from text hash (`key`) to `n_tokens` and `log_likelihood` (`value`)."""
    base_scores_df = stored(
        _score_distinct_texts(_add_text_hash_key(docs), model), "measures"
    )

    # log(1) is 0, so `floor` needs no correction for words that occur once.
    rare_df = base_scores_df.select("key", explode("rare").alias("word"))
    counts_df = model.words.filter(col("count").between(2, model.common.threshold))
    corrections_df = (
        rare_df.join(counts_df, "word")
        .groupBy("key")
        .agg(F.sum(log("count")).alias("gain"))
    )
    log_likelihood = col("floor") + coalesce("gain", lit(0.0))
    value = struct("n_tokens", log_likelihood.alias("log_likelihood"))
    return base_scores_df.join(corrections_df, "key", "left").select(
        "key", value.alias("value")
    )


def _score_distinct_texts(keyed_df: DataFrame, model: MaskedModel) -> DataFrame:
    """Return one row per distinct text `key` with the fields of `MaskedModel.measure`.

    Tokenization is skipped if the model already has the tokens of every input text.
    """
    keys = materialize(keyed_df.select("key").distinct(), "keys")
    tokenized_df = model.texts.rows
    if not keys.rows.join(tokenized_df, "key", "left_anti").isEmpty():
        return (
            with_struct_fields(keyed_df, model.measure("text"))
            .drop("text")
            .dropDuplicates(["key"])
        )
    if keys.row_count < model.texts.row_count:
        tokenized_df = tokenized_df.join(keys.rows, "key", "left_semi")
    network, reach = model.network, model.reach

    def predict(tokens: pa.Array) -> pa.Array:
        return pa.array(_sum_log_probs(network, reach, tokens))

    n_tokens = (F.length("tokens") / _TOKEN_TYPE.itemsize).cast("long")
    lower_bound = arrow_udf(predict, "double")("tokens") + col("shares")
    return tokenized_df.select(
        "key", n_tokens.alias("n_tokens"), lower_bound.alias("floor"), "rare"
    )


def _score_batch(
    lexicon: Lexicon,
    common: CommonWords,
    network: WindowNetwork,
    reach: int,
    texts: pa.Array,
) -> pa.Array:
    tokens, rare_log_probs, rare_hashes = _encode(lexicon, common, texts).flatten()
    n_tokens = np.diff(text_bytes(tokens)[1]) // _TOKEN_TYPE.itemsize
    lower_bound = _sum_log_probs(network, reach, tokens) + rare_log_probs.to_numpy()
    return pa.StructArray.from_arrays(
        [n_tokens, lower_bound, rare_hashes], ["n_tokens", "floor", "rare"]
    )


def _sum_log_probs(network: WindowNetwork, reach: int, tokens: pa.Array) -> np.ndarray:
    """Sum the token log-probabilities of each text."""
    sums = np.zeros(len(tokens))
    string_view = tokens.cast(pa.large_binary()).view(pa.large_string())
    for rows, chunk in text_slices(string_view, _TOKEN_SLICE_BYTES):
        data, offsets = text_bytes(chunk)
        token_ids = data.view(_TOKEN_TYPE)
        offsets = offsets // _TOKEN_TYPE.itemsize
        windows = _build_context_windows(
            token_ids, offsets, reach, network.class_bounds[-1]
        )
        sums[rows] = segment_sums(network.log_probabilities(windows), offsets)
    return sums


def _distinct_words_to_arrow(words: Words) -> pa.Array:
    return pa.array(words.distinct, pa.large_binary())


def _hash_suffixes(word_bytes: pa.Array) -> np.ndarray:
    suffixes = pc.dictionary_encode(
        pc.binary_slice(word_bytes, -_ENDING_BYTES, np.iinfo(np.int32).max)
    )
    distinct = suffixes.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh32_intdigest, distinct), np.int64)[
        suffixes.indices.to_numpy()
    ]


def _length_classes(word_bytes: pa.Array) -> np.ndarray:
    return (
        np.minimum(pc.binary_length(word_bytes).to_numpy(), _RARE_LENGTHS).astype(
            np.int32
        )
        - 1
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, texts in text_slices(batch["text"], 2 * _SLICE_BYTES):
            words = Words.of(texts, lower=True)
            counts = np.bincount(words.codes, minlength=len(words.distinct))
            lengths = _length_classes(_distinct_words_to_arrow(words))
            columns = [words.distinct_hashes().view(np.int64), lengths, counts]
            yield pa.record_batch(columns, ["word", "length", "count"]).filter(
                counts > 0
            )


def _build_lexicon(words: DataFrame, size: int) -> Lexicon:
    top_words = words.orderBy(desc("count"), "word").take(size)
    frequent_hashes, lengths, counts = np.array(top_words, np.int64).reshape(-1, 3).T

    # Add-one smoothing: each length class starts at 1 to account for unseen words.
    rare_counts = np.ones(_RARE_LENGTHS, np.int64)
    for length, total in words.groupBy("length").agg(F.sum("count")).collect():
        rare_counts[length] += total
    np.subtract.at(rare_counts, lengths, counts)
    return Lexicon(frequent_hashes, np.append(counts, rare_counts))


def _encode(lexicon: Lexicon, common: CommonWords, texts: pa.Array) -> pa.Array:
    """Encode each text as `tokens`, `shares` (summed log-probabilities of rare words within their
    length class) and `rare` (hashes of rare words missing from `common`, given a count of 1).
    """
    words = Words.of(texts, lower=True)
    input_ids, entries, hashes = lexicon.look_up(words)
    is_rare = entries >= len(lexicon.frequent)
    counts = common.counts_of(hashes)
    log_probs = np.log(np.maximum(counts, 1)) - np.log(lexicon.counts)[entries]
    positions = np.flatnonzero((is_rare & (counts == 0)).take(words.codes))
    columns = [
        to_binary_array(input_ids.take(words.codes), words.bounds),
        segment_sums(np.where(is_rare, log_probs, 0.0).take(words.codes), words.bounds),
        to_list_array(
            hashes.take(words.codes.take(positions)),
            positions.searchsorted(words.bounds),
        ),
    ]
    return pa.StructArray.from_arrays(columns, ["tokens", "shares", "rare"])


def _build_context_windows(
    tokens: np.ndarray, offsets: np.ndarray, reach: int, pad_id: int
) -> np.ndarray:
    # Pad around each text so that no window includes tokens from another text.
    starts = np.arange(len(tokens)) + offsets_to_segment_ids(offsets) * reach
    padded = np.full(len(tokens) + (len(offsets) + 1) * reach + 1, pad_id, _TOKEN_TYPE)
    padded[starts + reach] = tokens

    # Copying each window as a single element is several times faster than copying token by token.
    width = 2 * reach + 1
    packed_windows = sliding_window_view(padded, width).view(
        f"V{width * padded.itemsize}"
    )[:, 0]
    return packed_windows[starts].view(_TOKEN_TYPE).reshape(-1, width)


def _train_pass(
    examples_df: DataFrame,
    n_tasks: int,
    network: WindowNetwork,
    settings: ModelSettings,
) -> WindowNetwork:
    """Train one network replica per task and average the parameters, weighted by window count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(network, settings.learning_rate)
        n_windows = 0
        for windows in _training_batches(batches, settings, network.class_bounds[-1]):
            trainer.step(windows)
            n_windows += len(windows)
        if n_windows:
            params = trainer.vector
            size = len(params)
            chunks = to_binary_array(
                params, np.append(np.r_[:size:_AVERAGED_AT_ONCE], size)
            )
            columns = [np.arange(len(chunks)), np.full(len(chunks), n_windows), chunks]
            yield pa.record_batch(columns, ["part", "seen", "values"])

    partition_id = pmod(xxhash64("draw"), lit(n_tasks)).cast("int")
    partitioned_df = examples_df.repartitionById(
        n_tasks, partition_id
    ).sortWithinPartitions("draw")
    replicas_df = partitioned_df.mapInArrow(
        train_partition, "part long, seen long, values binary"
    )
    chunks_df = replicas_df.repartition("part").sortWithinPartitions("part")
    averaged = sorted(
        chunks_df.mapInArrow(_average_parameters, "part long, values binary").collect()
    )
    if not averaged:
        return network
    return network.with_flat(
        np.frombuffer(b"".join(row[1] for row in averaged), np.float32)
    )


def _training_batches(
    batches: Iterator[pa.RecordBatch], settings: ModelSettings, pad_id: int
) -> Iterator[np.ndarray]:
    rng = np.random.default_rng(settings.seed)
    for batch in batches:
        for start in range(0, len(batch), _TEXTS_SHUFFLED_TOGETHER):
            data, offsets = text_bytes(
                batch["tokens"].slice(start, _TEXTS_SHUFFLED_TOGETHER)
            )
            tokens = data.view(_TOKEN_TYPE)
            windows = _build_context_windows(
                tokens, offsets // tokens.itemsize, settings.reach, pad_id
            )
            if len(windows):
                shuffled = windows.take(rng.permutation(len(windows)), axis=0)
                yield from np.array_split(
                    shuffled, math.ceil(len(windows) / settings.batch_size)
                )


def _average_parameters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for chunk_id, replicas in groupby(rows, lambda row: row["part"]):
        weighted_sum = n_windows = 0
        for replica in replicas:
            weighted_sum += (
                np.frombuffer(replica["values"], np.float32).astype(float)
                * replica["seen"]
            )
            n_windows += replica["seen"]
        mean = (weighted_sum / n_windows).astype(np.float32)
        yield pa.record_batch({"part": [chunk_id], "values": [mean.tobytes()]})
