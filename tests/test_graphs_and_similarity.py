"""Tests for chain resolution, connected components and fuzzy matching against brute force."""

import math
import random
import string

import pytest

from snapwake.operators import similarity, skew
from snapwake.operators.graphs import connected_components, resolve_chains
from snapwake.operators.similarity import find_similar_labels
from snapwake.operators.skew import HOT_ROWS_SETTING
from tests.support import bag, settings, brute_force_similar_pairs


def test_resolve_chains_handles_long_chains_merges_and_cycles(table):
    successors = {n: n + 1 for n in range(300)}
    successors |= {n: 150 for n in range(1000, 1050)}
    successors |= {n: 2000 + (n + 1) % 16 for n in range(2000, 2016)}
    successors |= {n: n + 1 for n in range(1960, 2000)} | {3000: 3000}

    def traverse_chain(node):
        current, visited = node, set()
        while current in successors and current not in visited:
            visited.add(current)
            current = successors[current]
        return (
            (node, None, None) if current in visited else (node, current, len(visited))
        )

    edges_df = table("node int, successor int", list(successors.items()))
    assert bag(resolve_chains(edges_df)) == bag(list(map(traverse_chain, successors)))


@pytest.mark.parametrize("shape", ["sorted path", "star on the largest", "random"])
def test_connected_components_match_brute_force(table, shape):
    rng = random.Random(0)
    edges = {
        "sorted path": [(n, n + 1) for n in range(200)],
        "star on the largest": [(299, n) for n in range(0, 299, 2)]
        + [(1, 1), (3, None)],
        "random": [(rng.randrange(300), rng.randrange(300)) for _ in range(200)],
    }[shape]
    components = {node: {node} for node in range(300)}
    for source, target in edges:
        if target is not None:
            merged = components[source] | components[target]
            components.update(dict.fromkeys(merged, merged))

    nodes_df = table("node int", [(node,) for node in [*components, 0, None]])
    actual_df = connected_components(nodes_df, table("source int, target int", edges))
    assert bag(actual_df) == bag(
        [(node, min(members), len(members)) for node, members in components.items()]
    )


def test_similar_labels_with_common_prefixes_and_long_strings(table, either_path):
    rng = random.Random(0)

    def random_string(length):
        return "".join(rng.choices(string.ascii_lowercase + "é😀", k=length))

    def add_typo(label):
        pos = rng.randrange(len(label))
        return (
            label[:pos]
            + random_string(rng.randrange(3))
            + label[pos + rng.randrange(3) :]
        )

    prefix = random_string(3000)
    left = {
        f"title to follow {random_string(rng.randrange(2, 12))}" for _ in range(150)
    }
    left |= {random_string(rng.randrange(10, 40)) for _ in range(150)} | {
        random_string(5000)
    }
    right = set(map(add_typo, sorted(left))) | {
        "ab",
        "abc",
        prefix + random_string(3000),
    }
    left |= {"ab", "abc", prefix + random_string(3000)}

    input_dfs = (
        table("label string", [(label,) for label in side]) for side in (left, right)
    )
    pairs_df = find_similar_labels(*input_dfs, threshold=0.7).select(
        "left.label", "right.label", "similarity"
    )
    actual = bag(pairs_df)
    expected = bag(brute_force_similar_pairs(left, right, 0.7))
    assert len(expected) > 150 and not actual - expected
    assert all(a != b for a, b, _ in expected - actual)
    assert len(expected - actual) <= math.ceil(0.01 * len(expected))


@pytest.mark.parametrize("threshold", [0.5, 0.7])
def test_hot_bucket_filters_cause_no_false_negatives(spark, table, threshold):
    rng = random.Random(1)
    text = "".join(rng.sample(string.ascii_letters, 40))
    substrings = [text[rng.randrange(15) : -rng.randrange(1, 20)] for _ in range(180)]
    left = set(substrings[::2])
    right = set(substrings[1::2])
    expected = brute_force_similar_pairs(left, right, threshold)
    assert any(score == threshold for _, _, score in expected)

    # Narrow LSH bands make misses negligible, and a bucket counts as hot once it has two labels.
    input_dfs = (
        table("label string", [(label,) for label in side]) for side in (left, right)
    )
    with settings(spark, {HOT_ROWS_SETTING: "200"}):
        pairs_df = find_similar_labels(
            *input_dfs, threshold, band_width=1, miss_rate=1e-9
        )
        assert bag(pairs_df.select("left.label", "right.label", "similarity")) == bag(
            expected
        )


def test_common_prefix_does_not_cause_all_pairs_comparison(table):
    rng = random.Random(2)

    def random_string(length):
        return "".join(rng.choices(string.ascii_lowercase, k=length))

    # Any two labels have a similarity of about 0.6, so nearly all 25 million pairs share a band.
    prefix = random_string(80)
    left, right = ([prefix + random_string(25) for _ in range(5000)] for _ in range(2))
    expected = [(label, label[:-2] + "##") for label in left[:50]]
    right += [typo_label for _, typo_label in expected]
    input_dfs = (
        table("label string", [(label,) for label in side]) for side in (left, right)
    )
    pairs_df = find_similar_labels(*input_dfs, threshold=0.7)
    assert bag(pairs_df.select("left.label", "right.label")) == bag(expected)


def test_all_hot_buckets_are_split_even_above_broadcast_limit(
    spark, table, monkeypatch
):
    def pair_join_spy(*args):
        candidates_df = skew.pair_join(*args)
        candidate_counts.append(candidates_df.count())
        return candidates_df

    candidate_counts, rng = [], random.Random(3)
    monkeypatch.setattr(skew, "BROADCAST_HOT_KEYS", 2)
    monkeypatch.setattr(similarity, "pair_join", pair_join_spy)

    def random_string(length):
        return "".join(rng.choices(string.ascii_letters, k=length))

    # Without splitting, each of the 30 prefix groups would produce about 40,000 candidate pairs.
    prefixes = [random_string(80) for _ in range(30)]
    left, right = (
        [prefix + random_string(25) for prefix in prefixes for _ in range(100)]
        for _ in range(2)
    )
    right += left[:5]
    input_dfs = (
        table("label string", [(label,) for label in side]) for side in (left, right)
    )
    with settings(spark, {HOT_ROWS_SETTING: "1000"}):
        pairs_df = find_similar_labels(*input_dfs, threshold=0.7, band_width=1)
        assert bag(pairs_df.select("left.label")) == bag(
            [(label,) for label in left[:5]]
        )
    assert candidate_counts[0] < 100_000
