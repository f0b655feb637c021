"""Test the window network against reference formulas, and its scores on unseen text."""

import math
import random
import sys
import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from snapwake.llm import jobs, pseudo_likelihood, window_network
from snapwake.llm.pseudo_likelihood import (
    ModelSettings,
    score_documents,
    train_masked_model,
)
from snapwake.llm.texts import Words
from snapwake.llm.window_network import Trainer, WindowNetwork
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, split_words
from tests.support import bag

SMALL_MODEL_SETTINGS = ModelSettings(
    vocabulary=35, batch_size=64, windows_per_task=3_000
)


def counting(seed, length=60):
    """Generate synthetic tokens whose numbers increase by 1 or 2 at each step, modulo 40."""
    rng = random.Random(seed)
    return [
        f"w{n % 40}"
        for n in np.cumsum([rng.randrange(40), *rng.choices((1, 2), k=length)])
    ]


def create_texts_df(table, texts):
    return table(
        "doc_id long, text string", [(n, " ".join(t)) for n, t in enumerate(texts)]
    )


@pytest.fixture(scope="module")
def corpus(table):
    return create_texts_df(table, map(counting, range(2500)))


@pytest.fixture(scope="module")
def model(corpus):
    return train_masked_model(corpus, SMALL_MODEL_SETTINGS)


@pytest.fixture
def network():
    template = WindowNetwork.untrained(
        np.arange(30, 0, -1), reach=2, embedding=3, hidden=4, seed=0
    )
    return template.with_flat(
        np.random.default_rng(0).normal(size=len(template.flat()))
    )


def test_masked_token_probabilities_sum_to_one(network):
    windows = np.array([[3, 30, token, 7, 1] for token in range(30)])
    assert np.exp(network.log_probabilities(windows)).sum() == pytest.approx(
        1, abs=1e-5
    )


def test_gradient_matches_finite_differences(network):
    windows = np.random.default_rng(1).integers(30, size=(50, 5))
    params = network.flat()

    def loss(weights):
        return -network.with_flat(weights).log_probabilities(windows).mean(dtype=float)

    expected = [
        (loss(params + h) - loss(params - h)) / 2e-3 for h in np.eye(len(params)) * 1e-3
    ]
    assert network.gradient(windows) == pytest.approx(expected, abs=1e-3)


@pytest.mark.parametrize("offset", [-200, 200])
def test_softmax_is_numerically_stable_for_extreme_logits(network, offset):
    windows = np.random.default_rng(1).integers(30, size=(50, 5))
    shifted = network.with_flat(network.flat().astype(np.float32))
    for layer in ("classes", "tokens"):
        shifted.parameters[layer][:, -1] += offset
    expected = network.log_probabilities(windows)
    assert shifted.log_probabilities(windows) == pytest.approx(expected, abs=1e-3)
    assert shifted.gradient(windows) == pytest.approx(
        network.gradient(windows), abs=1e-3
    )


def test_gradient_matches_finite_differences_for_even_embedding_size():
    template = WindowNetwork.untrained(
        np.arange(30, 0, -1), reach=2, embedding=4, hidden=4, seed=0
    )
    rng = np.random.default_rng(0)
    windows = rng.integers(30, size=(50, 5))
    params, direction = rng.normal(size=(2, len(template.flat())))
    loss_minus, loss_plus = (
        -template.with_flat(params + step * direction)
        .log_probabilities(windows)
        .mean(dtype=float)
        for step in (-1e-3, 1e-3)
    )
    directional_derivative = template.with_flat(params).gradient(windows) @ direction
    assert directional_derivative == pytest.approx(
        (loss_plus - loss_minus) / 2e-3, abs=1e-3
    )


def test_training_matches_reference_rmsprop(network):
    trainer = Trainer(network, 0.001)
    params = network.flat()
    square_avg = 0
    for step, windows in enumerate(
        np.random.default_rng(1).integers(30, size=(300, 2, 5)), 1
    ):
        trainer.step(windows)
        gradient = network.with_flat(params).gradient(windows)
        square_avg = 0.99 * square_avg + 0.01 * gradient**2
        params -= 0.001 * gradient / (np.sqrt(square_avg / (1 - 0.99**step)) + 1e-5)
    assert trainer.vector == pytest.approx(params, abs=1e-8)


def test_training_step_makes_few_function_calls_per_class():
    def count_calls_and_classes(size):
        trainer = Trainer(
            network := WindowNetwork.untrained(np.ones(size), 2, 4, 4, seed=0), 0.01
        )
        windows = np.repeat(np.arange(size)[:, None], 5, axis=1)
        events = []
        sys.setprofile(lambda frame, event, arg: events.append(event))
        try:
            trainer.step(windows)
        finally:
            sys.setprofile(None)
        return np.array(
            [sum("call" in event for event in events), len(network.class_bounds)]
        )

    extra_calls, extra_classes = count_calls_and_classes(
        3_200
    ) - count_calls_and_classes(200)
    assert extra_calls <= 5 * extra_classes


def measure_peak_bytes(func, windows):
    tracemalloc.start()
    try:
        func(windows)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("training", [True, False])
def test_buffers_are_reused_across_batches(training):
    net = WindowNetwork.untrained(
        np.arange(30, 0, -1), reach=2, embedding=2, hidden=128, seed=0
    )
    windows = np.random.default_rng(0).integers(30, size=(50_000, 5), dtype=np.uint16)
    process_batch = Trainer(net, 0.01).step if training else net.log_probabilities
    process_batch(windows)
    hidden_layer_bytes = len(windows) * 128 * 4
    assert measure_peak_bytes(process_batch, windows) < hidden_layer_bytes


@pytest.mark.parametrize("size", [0, 1, 128, 129, 5_000])
def test_log_probabilities_match_reference_formula(network, size):
    weights = network.parameters
    bounds = network.class_bounds

    def ref(window):
        inputs = weights["embeddings"][np.delete(window, 2)].ravel()
        hidden = np.append(np.tanh(inputs @ weights["hidden"]), 1)
        classes, tokens = (
            np.exp(weights[name] @ hidden) for name in ("classes", "tokens")
        )
        class_id = bounds.searchsorted(window[2], "right") - 1
        prob_in_class = (
            tokens[window[2]] / tokens[bounds[class_id] : bounds[class_id + 1]].sum()
        )
        return math.log(classes[class_id] / classes.sum() * prob_in_class)

    windows = np.random.default_rng(1).integers(30, size=(size, 5))
    assert network.log_probabilities(windows) == pytest.approx(
        list(map(ref, windows)), abs=1e-5
    )


def test_buffer_contents_do_not_leak_between_batches(network, monkeypatch):
    monkeypatch.setattr(window_network, "_SLOPES_AT_ONCE", 40)
    trainer, params, square_avg = Trainer(network, 0.001), network.flat(), 0
    monkeypatch.undo()
    for step, batch_size in enumerate([300, 257, 128, 100, 1, 129], 1):
        windows = np.random.default_rng(step).integers(30, size=(batch_size, 5))
        trainer.step(windows)
        gradient = np.mean(
            [network.with_flat(params).gradient(x) for x in windows[:, None]], 0
        )
        square_avg = 0.99 * square_avg + 0.01 * gradient**2
        params -= 0.001 * gradient / (np.sqrt(square_avg / (1 - 0.99**step)) + 1e-5)
    assert trainer.vector == pytest.approx(params, abs=1e-8)


def test_unseen_text_has_lower_perplexity_than_shuffled_text(table, model):
    unseen = [counting(f"unseen {n}") for n in range(20)]
    texts = unseen + [random.Random(0).sample(words, len(words)) for words in unseen]
    rows = (
        score_documents(create_texts_df(table, texts), model)
        .orderBy("doc_id")
        .collect()
    )
    assert (
        max(row.perplexity for row in rows[:20])
        < 12
        < min(row.perplexity for row in rows[20:])
    )


def test_prediction_uses_left_and_right_context(model):
    texts = ["w1 w2 w3 w4 w5", "w20 w21 w3 w4 w5", "w1 w2 w3 w20 w21"]
    windows, _ = model.lexicon.windows(Words.of(pa.array(texts)), model.reach)
    correct, wrong_left, wrong_right = model.network.log_probabilities(windows[2::5])
    assert correct > max(wrong_left, wrong_right)


def test_out_of_vocabulary_words_are_scored_by_frequency(table):
    train_df = create_texts_df(table, [["the"] * 50 + ["kale"] * 20 + ["leek"] * 4])
    model = train_masked_model(train_df, ModelSettings(vocabulary=1))
    # The last word is gibberish, made up for this test.
    test_df = create_texts_df(table, [["kale"], ["kale"], ["leek"], ["xqzj"]])
    rows = score_documents(test_df, model).orderBy("doc_id").collect()
    likelihood_ratios = [
        math.exp(row.log_likelihood - rows[-1].log_likelihood) for row in rows
    ]
    assert likelihood_ratios == pytest.approx([20, 20, 4, 1], rel=1e-4)


def test_distinguishes_out_of_vocabulary_context_words(table):
    pairs = [("kale", "a"), ("leek", "b")]
    texts = [[*pair, pair[1], pair[1], str(n)] for n in range(1500) for pair in pairs]
    model = train_masked_model(
        create_texts_df(table, texts), replace(SMALL_MODEL_SETTINGS, vocabulary=2)
    )
    windows, _ = model.lexicon.windows(
        Words.of(pa.array(["kale a", "leek a"])), model.reach
    )
    correct, wrong = model.network.log_probabilities(windows[1::2])
    assert correct > wrong


def test_trains_on_every_token_of_deduplicated_texts(spark, table, monkeypatch):
    target_count = spark.sparkContext.accumulator(0)

    class CountingTrainer(Trainer):
        def step(self, windows):
            target_count.add(len(windows))
            super().step(windows)

    monkeypatch.setattr(pseudo_likelihood, "Trainer", CountingTrainer)
    texts = [counting(n, length=n) for n in range(50)]
    train_masked_model(create_texts_df(table, texts * 2), SMALL_MODEL_SETTINGS)
    assert target_count.value == sum(map(len, texts))


def test_scoring_does_not_retokenize_training_texts(spark, corpus, model, monkeypatch):
    tokenized_count = spark.sparkContext.accumulator(0)

    class CountingWords(Words):
        @classmethod
        def of(cls, texts, lower=False):
            tokenized_count.add(len(texts))
            return super().of(texts, lower)

    monkeypatch.setattr(pseudo_likelihood, "Words", CountingWords)
    assert [row.n_tokens for row in score_documents(corpus, model).collect()] == [
        61
    ] * 2500
    assert tokenized_count.value == 0


def test_cached_tokens_score_the_same_as_retokenized_texts(table, model):
    train_texts = [counting(n) for n in (0, 1, 1, 2)]
    cached, retokenized = (
        score_documents(create_texts_df(table, texts), model)
        .orderBy("doc_id")
        .collect()
        for texts in (train_texts, [*train_texts, counting("unseen")])
    )
    assert [row.n_tokens for row in retokenized] == [61] * 5
    expected = [row.log_likelihood for row in retokenized[:-1]]
    assert [row.log_likelihood for row in cached] == pytest.approx(expected)


def test_common_words_skip_word_count_join(corpus, model):
    assert model.words.count() > SMALL_MODEL_SETTINGS.vocabulary
    assert not any(
        row[0].rare for row in corpus.select(model.measure("text")).collect()
    )


@pytest.mark.parametrize(("limit", "carried"), [(0, 0), (2, 2), (3, 2), (4, 4), (9, 5)])
def test_word_counts_are_exact_via_in_memory_lookup_or_join(
    table, monkeypatch, limit, carried
):
    monkeypatch.setattr(pseudo_likelihood, "_CARRIED_WORDS", limit)
    counts = {"kale": 20, "leek": 4, "okra": 4, "corn": 2, "dill": 1}
    texts = [[word] for word, count in counts.items() for _ in range(count)] + [
        ["the"] * 50
    ]
    docs_df = create_texts_df(table, texts)
    model = train_masked_model(docs_df, ModelSettings(vocabulary=1, passes=1))
    scores = {
        row.text: row.log_likelihood
        for row in score_documents(docs_df, model).collect()
    }
    likelihood_ratios = {
        word: math.exp(scores[word] - scores["dill"]) for word in counts
    }
    assert likelihood_ratios == pytest.approx(counts, rel=1e-4)
    assert len(model.common.hashes) == carried


def test_scores_are_independent_of_other_documents_and_partitioning(corpus, model):
    retrained_model = train_masked_model(corpus.repartition(3), SMALL_MODEL_SETTINGS)
    batch_rows = (
        score_documents(corpus, model).filter("doc_id < 3").orderBy("doc_id").collect()
    )
    single_row = score_documents(corpus.filter("doc_id = 1"), retrained_model).first()
    assert single_row.log_likelihood == pytest.approx(
        batch_rows[1].log_likelihood, rel=1e-3
    )


def test_job_scores_every_token(spark, data_dir, given):
    rows = jobs.pseudo_likelihoods(spark, data_dir).collect()
    expected = [
        (row.doc_id, len(split_words(row.text))) for row in given("documents").collect()
    ]
    assert bag([row[:2] for row in rows]) == bag(expected)
    assert all(1 < row.perplexity < math.inf for row in rows)


def test_handles_edge_case_rows(odd_docs):
    rows = score_documents(odd_docs, train_masked_model(odd_docs)).collect()
    assert bag([row[:4] for row in rows]) == bag(EDGE_CASE_DOCUMENTS)
    for row in rows:
        assert row.n_tokens == len(split_words(row.text)) and row["_fields"] == "mine"
        assert row.perplexity > 1 if row.n_tokens else row[-2:] == (0, None)


def test_model_trained_on_empty_corpus_can_score(no_docs, corpus):
    model = train_masked_model(no_docs)
    assert score_documents(no_docs, model).collect() == []
    assert score_documents(corpus, model).first().perplexity == pytest.approx(
        24, rel=1e-3
    )
