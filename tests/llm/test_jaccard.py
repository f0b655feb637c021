"""Tests for Jaccard links and connected components against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import greatest, least

from snapwake.llm import jaccard, jobs, jobs_sql, tiles
from snapwake.llm.components import find_connected_components
from snapwake.llm.jaccard import JaccardJoin, JoinSettings, drop_near_duplicates
from snapwake.llm.shingles import ShingleExchange, summarize_shingle_set, shingle_sets
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    generate_text,
    split_words,
)
from tests.support import assert_matches_sql, bag


def build_shingles(text, width=5):
    words = tuple(word.encode().lower() for word in split_words(text))
    starts = range(max(1, len(words) - width + 1) if words else 0)
    return frozenset(words[start : start + width] for start in starts)


def expected_component_ids(nodes, edges):
    groups = {node: {node} for node in nodes}
    for a, b, *_ in edges:
        if groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def brute_force_clusters(texts, settings):
    """Return the links between classes of identical shingle sets, and each document's `components` row."""
    sets = [build_shingles(text, settings.width) for text in texts]
    class_ids = [
        sets.index(shingles) if shingles else n for n, shingles in enumerate(sets)
    ]
    links = []
    for a, b in combinations(sorted(set(class_ids)), 2):
        overlap = len(sets[a] & sets[b])
        union = len(sets[a] | sets[b])
        if overlap and 100 * overlap >= settings.percent * union:
            links.append((a, b, overlap, overlap / union))
    component_ids = expected_component_ids(class_ids, links)
    return links, [
        (n, len(sets[n]), component_ids[c], c) for n, c in enumerate(class_ids)
    ]


def generate_near_duplicates(seed):
    """Generate texts of varied length by editing earlier ones, many near the similarity threshold."""
    rng, texts = random.Random(seed), []
    for length in (1, 4, 5, 6, 9, 10, 14, 24, 40, 90, 300):
        variants = [generate_text(seed + length, length).split()]
        for number in range(35):
            words = list(rng.choice(variants))
            position = rng.choice([0, len(words), rng.randint(0, len(words))])
            words[position : position + rng.randrange(3)] = [
                f"new{number}"
            ] * rng.randrange(3)
            variants.append(words)
        texts += [" ".join(words) for words in variants]
    texts += [
        f"{generate_text('shared', 60)} {generate_text(n, n % 20)}".upper()
        for n in range(60)
    ]
    rng.shuffle(texts)
    return texts


def documents(table, texts):
    return table(
        DOCUMENTS_SCHEMA, [(n, text, None, None) for n, text in enumerate(texts)]
    )


@pytest.mark.parametrize(
    "settings",
    [
        JoinSettings(),
        JoinSettings(boundary=0, first_room=2, room=8),
        JoinSettings(boundary=20, percent=70),
        JoinSettings(boundary=1000, width=2, percent=50, first_room=4, room=16),
    ],
    ids=["by cost", "all heavy", "mixed", "all light"],
)
def test_links_and_components_match_brute_force(table, settings):
    texts = generate_near_duplicates(settings.percent)
    links, components = brute_force_clusters(texts, settings)
    assert any(link[3] == settings.percent / 100 for link in links)
    join = JaccardJoin(documents(table, texts), settings)
    assert bag(join.links()) == bag(links)
    assert bag(join.components()) == bag(components)
    assert settings.boundary is not None or 0 < join.boundary < 1000


def test_job_matches_reference_sql(spark, data_dir):
    actual = jobs.duplicate_components(spark, data_dir)
    assert_matches_sql(actual, jobs_sql.DUPLICATE_COMPONENTS, data_dir)


def test_large_duplicate_groups_avoid_all_pairs_comparison(table, monkeypatch):
    def spy_complete_tiles(positions, capacity):
        assignments = complete_tiles(positions, capacity)
        assignment_counts.append(assignments.count())
        return assignments

    assignment_counts = []
    complete_tiles = tiles.complete_tiles
    monkeypatch.setattr(tiles, "complete_tiles", spy_complete_tiles)
    duplicate = generate_text("same", 30)
    base_text = generate_text("near", 40)
    prefix = generate_text("line", 12)
    texts = [
        (duplicate, f"{base_text} {n}", f"{prefix} {generate_text(n, 9)}")[n % 3]
        for n in range(12_000)
    ]
    actual = (
        JaccardJoin(documents(table, texts))
        .components()
        .select("doc_id", "component_id")
    )
    assert bag(actual) == bag([(n, n if n % 3 == 2 else n % 3) for n in range(12_000)])
    assert assignment_counts == [0]


def get_candidate_set_sizes(table, texts, width, percent):
    docs = documents(table, texts)
    summaries = docs.select(summarize_shingle_set("text", width).alias("set")).select(
        "set.*"
    )
    total_shingles = sum(len(build_shingles(text, width)) for text in texts)
    exchange = ShingleExchange(summaries, width, len(texts), total_shingles)
    return sorted(
        row.n_shingles for row in exchange.promising_sets(docs, percent).collect()
    )


@pytest.mark.parametrize("percent", [1, 50, 80, 95])
def test_similar_sets_are_candidates_when_shared_hashes_sort_last(table, percent):
    texts = set()
    for size in range(2, 130):
        words = [f"{size}-{number}" for number in range(size)]
        by_hash = [
            words[n]
            for n in np.argsort(np.concatenate(shingle_sets(pa.array(words), 1)))
        ]
        overlap = -(-size * percent // 100)
        if overlap < size:
            texts |= {" ".join(by_hash), " ".join(by_hash[-overlap:])}
    sizes = sorted(len(text.split()) for text in texts)
    assert get_candidate_set_sizes(table, sorted(texts), 1, percent) == sizes


def test_exact_duplicates_and_shared_boilerplate_do_not_create_candidates(table):
    texts = [
        f"{generate_text(n // 2, 400)} {generate_text('footer', 40)}"
        for n in range(200)
    ]
    near_duplicates = [generate_text("near", 100), generate_text("near", 101)]
    assert get_candidate_set_sizes(table, texts + near_duplicates, 5, 80) == [96, 97]


@pytest.mark.parametrize(
    "most_sieved", [jaccard.MOST_SIEVED, 0], ids=["sieved", "joined"]
)
def test_handles_edge_case_rows(table, with_clashes, monkeypatch, most_sieved):
    monkeypatch.setattr(jaccard, "MOST_SIEVED", most_sieved)
    extra = [(0, LONG_TEXT + " end"), (None, "ONE"), (11, "É"), (12, "é"), (13, "")]
    extra += [(14, LONG_TEXT[: len(LONG_TEXT) // 2]), (2, "")]
    rows = EDGE_CASE_DOCUMENTS + [(*row, None, None) for row in extra]
    docs = with_clashes(table(DOCUMENTS_SCHEMA, rows))
    duplicate_of = {(10, LONG_TEXT): 0, (None, "ONE"): 4}
    expected = [
        (row[0], len(build_shingles(row[1])), duplicate_of.get(row[:2], row[0]))
        for row in rows
    ]
    assert bag(JaccardJoin(docs).components().drop("class_id")) == bag(expected)

    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert bag(deduplicated.select("doc_id", "text")) == bag(
        list({row[:2] for row in rows} - set(duplicate_of))
    )


def test_handles_empty_input(no_docs):
    join = JaccardJoin(no_docs)
    assert join.components().collect() == join.links().collect() == []


def test_finds_connected_components_in_long_path_and_star_graphs(table):
    rng = random.Random(0)
    shuffled = rng.sample(range(1000, 1300), 300)
    edges = [(n, n + 1) for n in range(300)] + list(zip(shuffled, shuffled[1:]))
    edges += [(2999, n) for n in range(2000, 2999)]
    component_ids = expected_component_ids(
        {node for edge in edges for node in edge}, edges
    )
    endpoints = greatest("a", "b").alias("source"), least("a", "b").alias("target")
    actual = find_connected_components(
        table("a long, b long", edges).select(*endpoints)
    )
    assert bag(actual) == bag(
        [pair for pair in component_ids.items() if pair[0] != pair[1]]
    )
