"""Tests for held-out language ID accuracy and each signal alone. Languages and hosts are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from snapwake.llm import jobs
from snapwake.llm.language import (
    LanguageSettings,
    extract_host,
    identify_language,
    extract_declared_language,
)
from snapwake.llm.language_profiles import LanguageProfiles
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_DOCUMENTS, generate_text
from tests.support import bag

# Two languages with disjoint alphabets, plus a word that is equally frequent in both.
AMBIGUOUS_TEXT = "mmm " * 8
GERMAN = generate_text(0, 300, "abc")
FRENCH = GERMAN.translate(str.maketrans("abc", "xyz"))


@pytest.fixture(scope="module")
def profiles(table):
    rows = [
        (0, f"{GERMAN} {AMBIGUOUS_TEXT}", "de", None),
        (1, f"{FRENCH} {AMBIGUOUS_TEXT}", "FR-ca", None),
    ]
    return LanguageProfiles.train(table(DOCUMENTS_SCHEMA, rows))


def test_text_only_accuracy_on_held_out_documents(given):
    docs = given("documents")
    profiles = LanguageProfiles.train(docs.filter("doc_id % 2 = 0"))
    null_col = lit(None).cast("string")
    rows = identify_language(
        docs.filter("doc_id % 2 = 1"), profiles, null_col, null_col
    ).collect()
    assert np.mean([row.language == row.lang for row in rows]) > 0.97


def test_job_covers_documents_and_pages(spark, data_dir, given):
    rows = jobs.languages(spark, data_dir).collect()
    expected = {(row.doc_id, None): row.lang for row in given("documents").collect()}
    expected |= {
        (None, row.page_id): row.url.split("/")[3] for row in given("pages").collect()
    }
    assert len(rows) == len(expected)
    assert (
        np.mean([row.kept and row.language == expected[row[:2]] for row in rows]) > 0.97
    )


def test_each_signal_resolves_ambiguous_text(table, profiles):
    context = [(GERMAN, None, "https://a.shop.example.com/")] * 60
    context += [(FRENCH, None, "https://b.shop.example.com/")] * 30
    context += [(FRENCH, None, f"http://site{n}.test") for n in range(30)]
    cases = {
        (AMBIGUOUS_TEXT, "fr", None): "fr",
        (AMBIGUOUS_TEXT, "de-AT", None): "de",
        (AMBIGUOUS_TEXT, None, "https://example.fr/"): "fr",
        (AMBIGUOUS_TEXT, None, "https://example.de/"): "de",
        (AMBIGUOUS_TEXT, None, "https://b.shop.example.com/"): "fr",
        (AMBIGUOUS_TEXT, None, "https://new.example.com/"): "de",
        (AMBIGUOUS_TEXT, None, "https://new.test/"): "fr",
        (FRENCH, "de", "https://a.shop.example.com/"): "fr",
        ("привет мир " * 20, "de", None): "und",
    }
    docs = table(
        DOCUMENTS_SCHEMA, [(0, *row) for row in context] + [(1, *row) for row in cases]
    )
    settings = LanguageSettings(accepted=("fr",))
    rows = (
        identify_language(docs, profiles, settings=settings)
        .filter("doc_id = 1")
        .collect()
    )
    assert {row[1:4]: row.language for row in rows} == cases
    assert all(row.kept == (row.language == "fr") for row in rows)


def test_rejects_ambiguous_text_without_other_signals(table, profiles):
    row = identify_language(
        table(DOCUMENTS_SCHEMA, [(0, AMBIGUOUS_TEXT, None, None)]), profiles
    ).first()
    assert (row.language, row.confidence, row.kept) == ("de", pytest.approx(0.5), False)


def test_learns_and_keeps_rare_language(table):
    rows = [(n, generate_text(n, 20, "abc"), "de", "a") for n in range(4995)]
    rows += [(-1, generate_text(n, 60, "rst"), "es", "a") for n in range(5)]
    profiles = LanguageProfiles.train(table(DOCUMENTS_SCHEMA, rows))
    docs = table(
        DOCUMENTS_SCHEMA, [*rows, (-1, generate_text("untagged", 60, "rst"), None, "a")]
    )
    actual = identify_language(docs, profiles).select(
        col("doc_id") < 0, "language", "kept"
    )
    assert bag(actual) == {(False, "de", True): 4995, (True, "es", True): 6}


def test_language_without_profile_falls_back_to_declaration_and_host(table, profiles):
    unknown_text = generate_text(1, 60, "rst")
    mixed_text = f"{generate_text(2, 30, 'abc')} {generate_text(3, 30, 'rst')}"
    context = [(unknown_text, None, "abroad")] * 60 + [(GERMAN, None, "home")] * 60
    cases = {
        (unknown_text, "fi", None): "fi",
        (unknown_text, None, None): "und",
        (mixed_text, "nl", None): "nl",
        (mixed_text, None, None): "de",
        (GERMAN, "xx", None): "de",
        ("abc", "fi", "abroad"): "fi",
        ("abc", "fi", "home"): "de",
    }
    docs = table(
        DOCUMENTS_SCHEMA, [(0, *row) for row in context] + [(1, *row) for row in cases]
    )
    rows = identify_language(docs, profiles).filter("doc_id = 1").collect()
    assert {row[1:4]: row.language for row in rows} == cases
    assert all(
        row.kept == (row.language != "und" and row.text != "abc") for row in rows
    )


def test_parses_declared_language_and_host_leniently(table):
    cases = [
        (
            "<HTML class=a LANG='pt-BR'>",
            "HTTP://me@Example.org.:80/a@b",
            "pt",
            "example.org",
        ),
        (
            '<html><meta http-equiv="Content-Language" content="de, en">',
            "src7",
            "de",
            "src7",
        ),
        ("<html lang=''><p lang=fr>", "", None, None),
        (None, None, None, None),
    ]
    pages = table("html string, url string", [case[:2] for case in cases])
    assert bag(
        pages.select("*", extract_declared_language("html"), extract_host("url"))
    ) == bag(cases)


def test_handles_edge_case_rows(odd_docs):
    rows = identify_language(odd_docs, LanguageProfiles.train(odd_docs)).collect()
    assert bag([row[:4] for row in rows]) == bag(EDGE_CASE_DOCUMENTS)
    for row in rows:
        assert row["_host"] == row["_evidence"] == "mine" and 0 <= row.confidence <= 1
        if not (row.text or "").strip():
            assert (row.language, row.confidence, row.kept) == ("und", 0, False)
        elif row.doc_id != 9:
            assert (row.language, row.kept) == ("en", row.text != "One")


def test_empty_training_set_yields_undetermined_language(table, no_docs):
    profiles = LanguageProfiles.train(no_docs)
    assert identify_language(no_docs, profiles).collect() == []
    row = identify_language(
        table(DOCUMENTS_SCHEMA, [(0, GERMAN, "de", "a")]), profiles
    ).first()
    assert (row.language, row.kept) == ("und", False)
