"""Encode texts as token ids using a vocabulary file from the `tokenizers` library."""

from __future__ import annotations

import json
from array import array
from dataclasses import dataclass, field
from itertools import compress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from snapwake.llm.texts import Words, lengths_to_offsets, concat_ranges, segment_sums

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# A task clears its cache of encoded words once it exceeds this many entries.
_WORD_CACHE_SIZE = 2_000_000
_WORDS_PER_CALL = 2_000

# Preprocessing in CLIP-style tokenizers: NFC normalization, lowercasing, splitting into pre-tokens
# and byte-to-character mapping. Run per word, these steps cost more than the model itself.
_PRE_TOKEN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _PRE_TOKEN_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Bytes map to their Latin-1 characters. Non-printable bytes map to code points from 256 upward.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_CHARACTERS = np.arange(256, dtype="<u2")
_BYTE_CHARACTERS[_NON_PRINTABLE_BYTES] = 256 + np.arange(len(_NON_PRINTABLE_BYTES))

# Words that Arrow preprocesses exactly as the tokenizer does. Their characters have long been in
# Unicode, never compose, are not whitespace, and lowercase to a single character (unlike U+0130).
# "<" is excluded because it marks added tokens.
_PLAIN_WORD_PATTERN = (
    "^[!-;=-~\u2010-\u2027"  # ASCII, dashes and quotes
    "\u00a1-\u012f\u0131-\u024f\u1e00-\u1eff"  # Latin
    "\u0391-\u03a1\u03a3-\u03ce\u0400-\u045f"  # Greek, Cyrillic
    "\u05d0-\u05ea\u0621-\u063a\u0641-\u064a"  # Hebrew, Arabic
    "\u3001\u3002\u3041-\u3096\u30a1-\u30fc\u4e00-\u9fa5\uac00-\ud7a3]+$"  # East Asian
)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition and its end-of-document token id.

    Set `by_word` if the tokenizer discards whitespace and treats each word independently. Each
    distinct word is then encoded only once, which produces the same ids many times faster.
    """

    definition: str = field(repr=False)
    end_id: int
    by_word: bool = False

    @classmethod
    def from_file(
        cls, path: str | Path, end_id: int, by_word: bool = False
    ) -> Vocabulary:
        """Read the definition on the driver; it is serialized to executors with their tasks."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id, by_word)


class Encoder:
    """Encodes texts as token ids within a single task."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._splits_words = vocabulary.by_word and _has_supported_pipeline(vocabulary)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and per-text counts."""
        ids, counts = (
            self._by_word(texts) if self._vocabulary.by_word else self._by_text(texts)
        )
        return np.insert(ids, np.cumsum(counts), self._vocabulary.end_id), counts + 1

    def _by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            np.array(
                self._tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
            )
            for text in texts.to_pylist()
        ]
        return np.concatenate(encoded), np.fromiter(map(len, encoded), np.int64)

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(texts)
        if len(self._hashes) > _WORD_CACHE_SIZE:
            self._forget()
        hashes = words.distinct_hashes()
        order = np.argsort(hashes)
        left, right = (
            self._hashes.searchsorted(hashes[order], side) for side in ("left", "right")
        )
        cache_misses = order[left == right]
        self._learn(
            [words.distinct[i] for i in cache_misses.tolist()], hashes[cache_misses]
        )
        spans = np.empty((len(hashes), 2), np.int64)
        spans[order] = self._spans[self._hashes.searchsorted(hashes[order])]
        starts, lengths = spans.take(words.codes, axis=0).T
        return self._ids[concat_ranges(starts, lengths)], segment_sums(
            lengths, words.bounds, np.int64
        )

    def _forget(self) -> None:
        """Reset the cache, which maps sorted word hashes to (start, length) spans of token ids."""
        self._hashes = np.empty(0, np.uint64)
        self._spans = np.empty((0, 2), np.int64)
        self._ids = np.empty(0, ID_TYPE)

    def _learn(self, words: list[bytes], sorted_hashes: np.ndarray) -> None:
        ids, lengths = (
            self._by_kind(words) if self._splits_words else self._by_tokenizer(words)
        )
        spans = np.column_stack(
            [len(self._ids) + lengths_to_offsets(lengths)[:-1], lengths]
        )
        insert_positions = self._hashes.searchsorted(sorted_hashes)
        self._hashes = np.insert(self._hashes, insert_positions, sorted_hashes)
        self._spans = np.insert(self._spans, insert_positions, spans, axis=0)
        self._ids = np.concatenate([self._ids, ids])

    def _by_kind(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode plain words directly with the model and all others with the full pipeline."""
        strings = pa.array(words, pa.large_binary()).view(pa.large_string())
        is_plain = pc.match_substring_regex(strings, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        lengths = np.empty(len(words), np.int64)
        plain_ids, lengths[is_plain] = self._by_model(strings.filter(is_plain))
        other_ids, lengths[~is_plain] = self._by_tokenizer(
            list(compress(words, ~is_plain))
        )
        is_plain_token = np.repeat(is_plain, lengths)
        ids = np.empty(len(is_plain_token), ID_TYPE)
        ids[is_plain_token], ids[~is_plain_token] = plain_ids, other_ids
        return ids, lengths

    def _by_model(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Pre-tokenize plain words in bulk, then encode each distinct pre-token with the model."""
        pre_tokens = Words.of(
            pc.replace_substring_regex(pc.utf8_lower(words), _PRE_TOKEN_PATTERN, r"\0 ")
        )
        characters = _BYTE_CHARACTERS[
            np.frombuffer(b" ".join(pre_tokens.distinct), np.uint8)
        ]
        strings = (
            characters.tobytes()
            .decode("utf-16-le")
            .split(chr(_BYTE_CHARACTERS[ord(" ")]))
        )
        tokenize = self._tokenizer.model.tokenize
        ids, offsets = array("I"), array("q", [0])
        for pre_token in strings:
            ids.fromlist([token.id for token in tokenize(pre_token)])
            offsets.append(len(ids))
        starts = np.asarray(offsets)[pre_tokens.codes]
        lengths = np.diff(offsets)[pre_tokens.codes]
        counts = segment_sums(lengths, pre_tokens.bounds, np.int64)
        return np.asarray(ids, ID_TYPE)[concat_ranges(starts, lengths)], counts

    def _by_tokenizer(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        strings = b" ".join(words).decode(errors="replace").split(" ")
        ids = [np.empty(0, ID_TYPE)]
        lengths = np.empty(len(words), np.int64)
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = strings[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, ID_TYPE))
            word_ids = np.array(encoding.word_ids, np.intp)
            lengths[start : start + len(batch)] = np.bincount(
                word_ids, minlength=len(batch)
            )
        return np.concatenate(ids), lengths


def _has_supported_pipeline(vocabulary: Vocabulary) -> bool:
    """Return whether the tokenizer applies exactly the steps above to plain words before BPE."""
    config = json.loads(vocabulary.definition)
    return (
        config.get("normalizer") == {"type": "Sequence", "normalizers": _NORMALIZERS}
        and config.get("pre_tokenizer")
        == {"type": "Sequence", "pretokenizers": _PRE_TOKENIZERS}
        and config["model"].get("type") == "BPE"
        and all("<" in token["content"] for token in config.get("added_tokens", []))
    )
