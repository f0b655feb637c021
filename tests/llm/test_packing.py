"""Tests that packed pieces reconstruct exactly the token IDs of each full text."""

import json
import os
import random
import zlib
from collections import Counter, defaultdict
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from snapwake.llm import jobs
from snapwake.llm.packing import chunk_documents, pack_documents
from snapwake.llm.tokens import Encoder, Vocabulary
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_DOCUMENTS, generate_text
from tests.support import bag


@pytest.fixture(scope="module")
def vocabulary():
    return jobs.load_vocabulary()


def expected_token_ids(vocabulary, texts):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    encodings = (
        tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    )
    return [encoding.ids + [vocabulary.end_id] for encoding in encodings]


def encode_texts(encoder, texts):
    ids, counts = encoder.encode(
        pa.array(texts, pa.large_binary()).view(pa.large_string())
    )
    return [token_ids.tolist() for token_ids in np.split(ids, np.cumsum(counts)[:-1])]


def expected_pieces(vocabulary, rows, max_length=2048):
    for (doc_id, *_), ids in zip(
        rows, expected_token_ids(vocabulary, [row[1] for row in rows])
    ):
        start, length = 0, max_length
        while start < len(ids):
            while start + length > len(ids):
                length //= 2
            piece = np.array(ids[start : start + length], "<u4").tobytes()
            yield doc_id, start, length, len(ids), piece
            start += length


def test_per_word_encoding_matches_full_text_encoding(vocabulary):
    # Synthetic, deliberately garbled text.
    parts = [
        *" \t\n\x0b\x1c\x85\u00a0\u0301\u0338eEΣİß'<!1😀\x00",
        "'ll",
        "<|endoftext|>",
        "word",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(3000)]
    ids, counts = Encoder(vocabulary).encode(pa.array(texts, pa.large_string()))
    actual = [token_ids.tolist() for token_ids in np.split(ids, np.cumsum(counts)[:-1])]
    assert actual == expected_token_ids(vocabulary, texts)


def test_only_unusual_words_fall_back_to_full_tokenizer(vocabulary):
    fallback_words = ["cafe\u0301", "İzmir", "end<|endoftext|>", "no\u00a0break"]
    texts = [
        " ".join(
            ["We'll", "«Élève»,", "1984.", "ΟΔΟΣ", "Привет!", "東京。", *fallback_words]
        )
    ]
    encoder = Encoder(vocabulary)
    tokenizer = encoder._tokenizer = Mock(wraps=encoder._tokenizer)
    assert encode_texts(encoder, texts) == expected_token_ids(vocabulary, texts)
    tokenizer_inputs = [
        word for call in tokenizer.encode.call_args_list for word in call.args[0]
    ]
    assert sorted(tokenizer_inputs) == sorted(fallback_words)


def test_encoding_matches_tokenizer_for_every_bmp_character(vocabulary):
    # Synthetic, deliberately garbled text.
    characters = map(chr, [*range(0xD800), *range(0xE000, 0x10000)])
    texts = [f"A{c}{c}'S{c}1{c}!{c}" for c in characters]
    assert encode_texts(Encoder(vocabulary), texts) == expected_token_ids(
        vocabulary, texts
    )


def test_encodes_slices_with_no_new_words_or_single_word_type(vocabulary):
    encoder = Encoder(vocabulary)
    # The last slice is synthetic, deliberately invalid UTF-8.
    for texts in (
        [b""],
        [b"One, two"],
        [b"two One,"],
        [b"<b>"],
        [b" "],
        [b"a\xffb c\xc3 one"],
    ):
        decoded = [text.decode(errors="replace") for text in texts]
        assert encode_texts(encoder, texts) == expected_token_ids(vocabulary, decoded)


@pytest.mark.parametrize("step", ["normalizer", "pre_tokenizer", "added_tokens"])
def test_respects_custom_tokenizer_steps(vocabulary, step):
    definition = json.loads(vocabulary.definition)
    definition[step] = {
        "normalizer": {"type": "NFD"},
        "pre_tokenizer": {"type": "WhitespaceSplit"},
        "added_tokens": [definition["added_tokens"][0] | {"content": "[SEP]"}],
    }[step]
    custom_vocab = Vocabulary(json.dumps(definition), vocabulary.end_id, by_word=True)
    texts = ["We'll meet[SEP] at the Café, in 1984."]
    assert (
        encode_texts(Encoder(custom_vocab), texts)
        == expected_token_ids(custom_vocab, texts)
        != expected_token_ids(vocabulary, texts)
    )


def test_job_returns_checksum_for_each_piece(spark, data_dir, given, vocabulary):
    pieces = expected_pieces(vocabulary, given("documents").collect())
    packed = jobs.packed_pieces(spark, data_dir)
    actual = packed.select("doc_id", "start", "length", "doc_tokens", "ids_crc32")
    assert bag(actual) == bag([(*piece[:4], zlib.crc32(piece[4])) for piece in pieces])


def test_handles_edge_case_rows(odd_docs, vocabulary):
    packed = pack_documents(odd_docs, vocabulary).collect()
    assert bag([row[:5] for row in packed]) == bag(
        list(expected_pieces(vocabulary, EDGE_CASE_DOCUMENTS))
    )
    assert sorted(row.sequence_id for row in packed) == list(range(len(packed)))
    assert {row.offset for row in packed} == {0}


def test_batches_by_length_regardless_of_partitioning(table, vocabulary):
    docs = table(
        DOCUMENTS_SCHEMA, [(n, generate_text(n, n), None, None) for n in range(120)] * 2
    )
    packed = pack_documents(docs, vocabulary, max_length=32, batch_tokens=24).collect()
    batches = defaultdict(list)
    for row in packed:
        batches[row.length, row.batch].append((row.doc_id, row.start))
    for (length, _), pieces in batches.items():
        assert len(set(pieces)) == len(pieces) <= max(1, 24 // length)
    for length, count in Counter(row.length for row in packed).items():
        assert sum(key[0] == length for key in batches) == -(
            -count // max(1, 24 // length)
        )
    assert bag(pack_documents(docs.repartition(3), vocabulary, 32, 24)) == bag(packed)


def test_supports_whitespace_preserving_tokenizer(table):
    vocabulary = Vocabulary.from_file(
        f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", 50256
    )
    rows = EDGE_CASE_DOCUMENTS[:-1]
    actual = chunk_documents(table(DOCUMENTS_SCHEMA, rows), vocabulary, max_length=64)
    assert bag(actual) == bag(list(expected_pieces(vocabulary, rows, 64)))


def test_handles_empty_input(no_docs, vocabulary):
    assert pack_documents(no_docs, vocabulary).collect() == []


def test_max_length_must_be_power_of_two(no_docs, vocabulary):
    with pytest.raises(ValueError, match="power of two"):
        chunk_documents(no_docs, vocabulary, max_length=1000)
