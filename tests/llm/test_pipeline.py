"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit, repeat

import corpus_pipeline
from snapwake.llm import packing
from snapwake.llm.frames import stored
from snapwake.llm.texts import text_slices
from tests.llm.corpus import DOCUMENTS_SCHEMA, split_words
from tests.llm.test_jaccard import build_shingles
from tests.llm.test_quality_rules import counts_of
from tests.support import bag, settings

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture(autouse=True)
def default_batches(spark):
    """Reset the Arrow batch size limit so a stage run on its own cannot leak it to other tests."""
    spark.conf.unset(BATCH_SETTING)
    yield
    spark.conf.unset(BATCH_SETTING)


@pytest.fixture(scope="module")
def results(spark, data_dir, given):
    """Return the input documents and each stage's output rows, keyed by stage name."""
    stage_dfs = {"start": given("documents")}
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs[name] = stored(
            stage(spark, list(stage_dfs.values())[-1], data_dir), name
        )
    return {name: df.collect() for name, df in stage_dfs.items()}


def test_filters_drop_rows_without_modifying_them(results):
    source, language_filtered, quality_filtered, deduped, mixed, _ = map(
        set, results.values()
    )
    assert source > language_filtered > quality_filtered > deduped >= mixed
    assert results["mixing"][0].__fields__ == results["start"][0].__fields__


def test_keeps_clean_documents_and_drops_low_quality_ones(results, given):
    quality = {row.doc_id: row.quality for row in given("labels").collect()}
    retained_ids = {row.doc_id for row in results["quality_rules"]}
    base_passed_ids = {
        row.doc_id for row in results["start"] if not counts_of(*row)[-1]
    }
    clean_ids = {doc_id for doc_id in base_passed_ids if quality.get(doc_id) == 1}
    assert len(clean_ids - retained_ids) <= 0.01 * len(clean_ids)
    assert not any(quality.get(doc_id) == 0 for doc_id in retained_ids)


def test_no_near_duplicates_remain(results):
    shingle_sets = sorted(
        (build_shingles(row.text) for row in results["near_duplicates"]), key=len
    )
    for i, left in enumerate(shingle_sets):
        candidates = (
            right for right in shingle_sets[:i] if len(right) >= 0.8 * len(left)
        )
        assert all(
            100 * len(left & right) < 80 * len(left | right) for right in candidates
        )


def test_packing_includes_every_sampled_copy(results):
    copy_counts = Counter(row.doc_id for row in results["mixing"])
    assert set(copy_counts.values()) == {1, 2}
    assert (
        Counter(row.doc_id for row in results["packing"] if row.start == 0)
        == copy_counts
    )
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in results[name])
        for name in ("near_duplicates", "mixing")
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.1)


def test_full_run_matches_stage_by_stage_output(spark, data_dir, results):
    assert bag(corpus_pipeline.run(spark, data_dir)) == bag(results["packing"])


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_handles_edge_case_rows_and_preserves_extra_columns(
    spark, data_dir, odd_docs, name, stage
):
    output_df = stage(spark, odd_docs, data_dir)
    assert output_df.columns == odd_docs.columns
    assert set() < set(output_df.collect()) <= set(odd_docs.collect())


def test_packing_limits_text_batch_size(spark, data_dir, monkeypatch):
    total_rows, oversized_batch_rows = (
        spark.sparkContext.accumulator(0) for _ in range(2)
    )

    def spy_text_slices(texts, limit):
        total_rows.add(len(texts))
        oversized_batch_rows.add(len(texts) * (texts.nbytes > 4 * 2**20))
        return text_slices(texts, limit)

    monkeypatch.setattr(packing, "text_slices", spy_text_slices)
    text = repeat(lit("the "), 2_000).alias("text")
    docs_df = spark.range(1_500, numPartitions=1).select(
        col("id").alias("doc_id"), text
    )
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, data_dir)
    assert packed_df.filter("start = 0").count() == total_rows.value == 1_500
    assert oversized_batch_rows.value == 0


def test_session_batch_size_takes_precedence(spark, data_dir, no_docs):
    with settings(spark, {BATCH_SETTING: "1000"}):
        corpus_pipeline.pack_sequences(spark, no_docs, data_dir)
        assert spark.conf.get(BATCH_SETTING) == "1000"


def test_run_restores_session_config_on_failure(spark, table, tmp_path):
    table(DOCUMENTS_SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    with pytest.raises(AnalysisException, match="labels"):
        corpus_pipeline.run(spark, str(tmp_path))
    assert spark.conf.get(BATCH_SETTING, None) is None


def test_handles_empty_corpus(spark, table, tmp_path):
    table(DOCUMENTS_SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    table("doc_id long, quality int", []).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
