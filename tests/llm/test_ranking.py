"""Test held-out accuracy, ranking from pairwise preferences, and top-fraction selection."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import desc

from snapwake.llm import jobs
from snapwake.llm.ranking import (
    learn_from_labels,
    learn_from_preferences,
    flag_top_fraction,
    rate_documents,
)
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, generate_text
from tests.support import bag

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def scores(spark, data_dir):
    return jobs.quality_scores(spark, data_dir)


def test_job_predicts_held_out_labels(scores, given):
    rows = scores.join(given("labels"), "doc_id", "left").collect()
    assert len(rows) == given("documents").count()
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    held_out_rows = [row for row in rows if row.held_out and row.quality is not None]
    assert np.mean([row.predicted == row.quality for row in held_out_rows]) > 0.97
    assert all(row.kept for row in held_out_rows if row.quality)


def test_scores_ignore_held_out_labels_and_metadata_columns(
    spark, scores, given, tmp_path
):
    labels_df = given("labels").join(scores.select("doc_id", "held_out"), "doc_id")
    flipped_df = labels_df.selectExpr(
        "doc_id", "if(held_out, 1 - quality, quality) AS quality"
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    given("documents").drop("lang", "source").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert bag(jobs.quality_scores(spark, str(tmp_path))) == bag(scores)


def test_learns_graded_ranking_from_pairwise_preferences(table):
    # Deliberately corrupted synthetic text: the higher the noise level (n % 5), the more symbols.
    def make_noisy_text(n):
        words = generate_text(n, 200).split()
        return " ".join(w + "#" * (i % 10 < 2 * (n % 5)) for i, w in enumerate(words))

    docs_df = table(
        "doc_id long, text string", [(n, make_noisy_text(n)) for n in range(300)]
    )
    pairs = [(n, n + 1) for n in range(200) if n % 5 < 4] + [(None, 1), (1, 999)]
    ranker = learn_from_preferences(docs_df, table("better long, worse long", pairs))
    held_out_df = rate_documents(docs_df.filter("doc_id >= 200"), ranker).orderBy(
        desc("rating")
    )
    noise_levels = [row.doc_id % 5 for row in held_out_df.collect()]
    assert np.corrcoef(noise_levels, sorted(noise_levels))[0, 1] > 0.95


@pytest.mark.parametrize("share, kept", [(0, 0), (0.2, 2), (0.3, 5), (0.6, 6), (1, 10)])
def test_top_fraction_includes_ties(table, share, kept):
    ratings = [9.0, 8.0, 5.0, 5.0, 5.0, 4.0, 3.0, 2.0, -1.0, -2.0]
    flagged_df = flag_top_fraction(
        table("rating double", [(rating,) for rating in ratings]), share
    )
    assert bag(flagged_df) == bag(
        [(rating, n < kept) for n, rating in enumerate(ratings)]
    )


@pytest.mark.parametrize(
    "bad", [[], [(2, 0), (3, 0)]], ids=["one class", "both classes"]
)
def test_handles_edge_case_rows(table, odd_docs, with_clashes, bad):
    labels_df = table(
        LABELS_SCHEMA,
        [(None, 0), (1, None), (4, 0), (4, 1), (5, 1), (5, 1), (6, 1), *bad],
    )
    rows = rate_documents(
        odd_docs, learn_from_labels(odd_docs, with_clashes(labels_df))
    ).collect()
    assert bag([row[:4] for row in rows]) == bag(EDGE_CASE_DOCUMENTS)
    assert all(0 <= row.score <= 1 for row in rows)
    score = {row.doc_id: row.score for row in rows}
    assert score[1] == score[2] and (
        score[2] < score[5] if bad else score[2] == score[5]
    )


def test_handles_empty_corpus_and_labels(table, no_docs):
    rated_df = rate_documents(
        no_docs, learn_from_labels(no_docs, table(LABELS_SCHEMA, []))
    )
    assert flag_top_fraction(rated_df, 0.5).collect() == []
