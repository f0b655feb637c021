"""Tests for mixture targets against a reference implementation, and samples against expected values."""

from collections import Counter

import pytest

from snapwake.llm import jobs
from snapwake.llm.mixing import (
    Mixture,
    sample_copy_counts,
    mix_sources,
    weights_by_source,
    plan_mixture,
)
from snapwake.operators.skew import BROADCAST_BYTES_SETTING
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_DOCUMENTS, split_words
from tests.support import bag, get_physical_plan, settings


def expected_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets, remaining_budget = {}, 1.5 * sum(sizes.values())
    while weights:
        shares = {
            source: remaining_budget * w / sum(weights.values())
            for source, w in weights.items()
        }
        capped_sources = [
            source for source in shares if shares[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]
    return targets


def sizes_by_source(rows):
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    return sizes


def test_job_meets_source_targets(spark, data_dir, given):
    sizes = sizes_by_source(given("documents").drop("n_chars").collect())
    targets = expected_targets(sizes)
    rows = jobs.source_mix(spark, data_dir).collect()
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert source_rows[0].target == pytest.approx(target)
        fraction = target / sizes[source] % 1
        stddev = (
            fraction * (1 - fraction) * sum(row.size**2 for row in source_rows)
        ) ** 0.5
        assert abs(sum(row.taken for row in source_rows) - target) <= 4 * stddev + 1e-6
    assert all(row.taken <= 2 * row.size for row in rows)


def test_samples_at_source_rate_regardless_of_partitioning(spark):
    docs = spark.range(30_000).selectExpr(
        "id doc_id", "'a b' text", "string(id % 3) source"
    )
    mixture = Mixture(weights_by_source({"0": 9, "1": 1}), budget=5 / 6)
    mixed = mix_sources(docs, mixture)
    copies = Counter(tuple(row) for row in mixed.select("source", "copy").collect())
    assert set(copies) == {("0", 0), ("0", 1), ("0", 2), ("1", 0)}
    assert copies["0", 0] == copies["0", 1] == 10_000
    assert copies["0", 2] == pytest.approx(2_500, abs=175) == copies["1", 0]
    with settings(spark, {BROADCAST_BYTES_SETTING: "-1"}):
        assert bag(mix_sources(docs.repartition(5), mixture)) == bag(mixed)
    assert not any(
        keyword in get_physical_plan(mixed)
        for keyword in ("Python", "Arrow", "hashpartitioning")
    )


def test_caps_rates_when_budget_exceeds_source_capacity(table):
    docs = table(
        DOCUMENTS_SCHEMA,
        [(1, "a b", None, "x"), (2, "c", None, None), (3, "", None, "empty")],
    )
    plan = plan_mixture(
        docs, Mixture(weights_by_source({None: 3}, others=1), budget=9, max_rate=2)
    )
    assert bag(plan.select("source", "rate")) == bag(
        [("x", 2), (None, 2), ("empty", 0)]
    )


def test_handles_edge_case_rows(odd_docs):
    sampled = sample_copy_counts(odd_docs, jobs.MIXTURE).collect()
    targets = expected_targets(sizes_by_source(EDGE_CASE_DOCUMENTS))
    assert bag([row[:4] for row in sampled]) == bag(EDGE_CASE_DOCUMENTS)
    for row in sampled:
        assert (
            row.size == len(split_words(row.text))
            and row["_plan"] == row["a.b"] == "mine"
        )
        assert row.target == pytest.approx(targets[row.source])
    assert len({row.copies for row in sampled if row.doc_id == 5}) == 1


def test_handles_empty_input(no_docs):
    assert mix_sources(no_docs, jobs.MIXTURE).collect() == []
