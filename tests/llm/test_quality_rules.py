"""Test text statistics against a Python reference, and learned rules against held-out labels."""

from collections import Counter

import numpy as np
from pyspark.sql.functions import col

from snapwake.llm import jobs
from snapwake.llm.decision_lists import DecisionList, learn_decision_list
from snapwake.llm.quality_rules import apply_quality_rules, learn_quality_rules
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_DOCUMENTS, split_words
from tests.support import bag, get_physical_plan

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
LABELS_SCHEMA = "doc_id long, quality int"


def counts_of(doc_id, text, *_):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + n for i, gram in enumerate(trigrams) if counts[gram] > 1 for n in range(3)
    }
    n_symbols = sum((text or "").count(symbol) for symbol in "#*$%&|<>")
    base_failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    stats = (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )
    return doc_id, *stats, base_failed


def test_job_computes_exact_counts_without_python_udfs_or_shuffles(
    spark, data_dir, given
):
    result_df = jobs.rule_verdicts(spark, data_dir)
    expected = [counts_of(*row) for row in given("documents").collect()]
    assert bag(result_df.select(*COUNT_COLUMNS, "base_failed")) == bag(expected)
    assert result_df.filter("kept AND base_failed").isEmpty()
    assert not any(
        node in get_physical_plan(result_df) for node in ("Python", "Arrow", "Exchange")
    )


def test_repetition_boundary_cases(table):
    distinct_words = " ".join(map(str, range(25)))
    texts = ["a a a", "a a a a", "a b c x a b c", "a\r\na\n a\n \n \na", "x " * 200_000]
    texts += [f"{distinct_words} {'x ' * repeats}" for repeats in (24, 25, 26)]
    rows = [(doc_id, text, None, None) for doc_id, text in enumerate(texts)]
    df = apply_quality_rules(table(DOCUMENTS_SCHEMA, rows), DecisionList())
    assert bag(df.select(*COUNT_COLUMNS, "base_failed")) == bag(
        [counts_of(*row) for row in rows]
    )
    assert bag(df.filter("kept").select("doc_id")) == bag([(6,)])


def test_rules_generalize_to_held_out_labels(given):
    docs_df = given("documents")
    labels_df = given("labels")
    rules = learn_quality_rules(docs_df, labels_df.filter("doc_id % 3 > 0"))
    test_df = apply_quality_rules(docs_df, rules).join(
        labels_df.filter("doc_id % 3 = 0"), "doc_id"
    )
    rows = test_df.filter("NOT base_failed").collect()
    assert np.mean([row.kept == bool(row.quality) for row in rows]) > 0.97
    assert all((row.rule is None) == row.kept for row in rows) and any(
        row.rule for row in rows
    )


def test_learns_conjunctions_despite_label_noise(table):
    rng = np.random.default_rng(0)
    features = {name: rng.random(4000) for name in ("a", "b", "c", "noise")}
    true_labels = ~(
        ((features["a"] > 0.7) & (features["b"] < 0.4)) | (features["c"] > 0.9)
    )
    rules = learn_decision_list(features, true_labels ^ (rng.random(4000) < 0.02))
    assert len(rules.rules) <= 6

    rows = np.column_stack(list(features.values())).tolist()
    df = table(", ".join(f"{name} double" for name in features), rows)
    predictions = df.select(
        rules.verdict({name: col(name) for name in features})
    ).collect()
    assert np.mean(np.ravel(predictions) == true_labels) > 0.99


def test_uninformative_features_produce_no_rules():
    labels = np.arange(300) % 4 > 0
    assert learn_decision_list({"same": np.ones(300)}, labels) == DecisionList((), True)
    assert learn_decision_list({"same": np.ones(300)}, ~labels) == DecisionList(
        (), False
    )


def test_handles_edge_case_rows(table, odd_docs, with_clashes):
    labels_df = table(
        LABELS_SCHEMA,
        [(None, 0), (1, None), (4, 0), (4, 1), (5, 1), (5, 1), (6, 1), (77, 0)],
    )
    rules = learn_quality_rules(odd_docs, with_clashes(labels_df))
    result_df = apply_quality_rules(odd_docs, rules).filter(
        "kept <> base_failed AND `a.b` = 'mine'"
    )
    expected = [counts_of(*row) for row in EDGE_CASE_DOCUMENTS]
    assert bag(result_df.select(*COUNT_COLUMNS, "base_failed")) == bag(expected)


def test_handles_empty_corpus_and_labels(table, no_docs):
    rules = learn_quality_rules(no_docs, table(LABELS_SCHEMA, []))
    assert (
        rules == DecisionList() and apply_quality_rules(no_docs, rules).collect() == []
    )
