"""Gradient checks for the recurrent network, and toxicity classifier tests on synthetic insults."""

import random

import numpy as np
import pyarrow as pa
import pytest

from quotemill.llm.corpus import CORPUS_SCHEMAS
from quotemill.llm.recurrent import backward, forward, init_weights
from quotemill.llm.toxicity import (
    ToxicitySettings,
    fit_toxicity_model,
    score_texts,
    score_toxicity,
)
from tests.helpers import make_df, collect_dicts, collect_tuples
from tests.llm.samples import documents, generate_words, text, with_conflicting_columns

INSULTS = ("blorx", "snarq", "grumph")
SETTINGS = ToxicitySettings(window=16, stride=12)


def insulting(seed: int, count: int) -> str:
    rng = random.Random(seed)
    words = generate_words(seed, count)
    words.insert(rng.randrange(count), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark,
        [(text if seed % 4 else insulting)(seed, 40) for seed in range(240)]
        + [None, ""],
    )
    labels = [(seed, 1, int(seed % 4 == 0)) for seed in range(250)] + [
        (None, 1, 1),
        (1, 1, None),
    ]
    return fit_toxicity_model(
        with_conflicting_columns(docs),
        make_df(spark, CORPUS_SCHEMAS["labels"], labels),
        settings=SETTINGS,
    )


@pytest.fixture
def network():
    rng = np.random.default_rng(1)
    weights = {
        name: values.astype(float)
        for name, values in init_weights(3, 2, 5, rng).items()
    }
    return weights, rng.standard_normal((5, 3, 3)), np.array([5, 1, 3])


def test_gradients_match_finite_differences(network):
    weights, inputs, lengths = network
    output_grad = np.array([1.0, -2.0, 0.5])
    weight_grads, input_grad = backward(
        weights, forward(weights, inputs, lengths, remember=True), output_grad
    )
    for values, grad in [
        (inputs, input_grad),
        *((weights[name], weight_grads[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            before = output_grad @ forward(weights, inputs, lengths).log_odds
            values[index] += 1e-7
            after = output_grad @ forward(weights, inputs, lengths).log_odds
            values[index] -= 1e-7
            assert (after - before) / 1e-7 == pytest.approx(grad[index], abs=1e-5)


def test_padding_does_not_affect_log_odds(network):
    weights, inputs, lengths = network
    unpadded = forward(weights, inputs[:3, 2:], lengths[2:]).log_odds
    assert forward(weights, inputs, lengths).log_odds[2] == pytest.approx(unpadded[0])


def test_classifies_held_out_texts_accurately(model):
    texts = [
        (text if seed % 2 else insulting)(seed, 60) for seed in range(1_000, 1_200)
    ]
    scores = score_texts(pa.array(texts), model)["score"]
    assert np.mean((scores >= 0.5) == (np.arange(200) % 2 == 0)) >= 0.97


def test_scores_all_windows_and_edge_case_rows(spark, model):
    long_text = " ".join([text(1, 40)] * 2_500)
    rows = [
        (0, long_text),
        (1, f"{long_text} BLORX!"),
        (2, "snarq"),
        (2, "snarq"),
        (3, "?! …"),
        (4, " \n"),
        (None, None),
    ]
    scored = collect_dicts(
        score_toxicity(with_conflicting_columns(documents(spark, rows)), model),
        "doc_id",
    )
    assert [row["score"] >= 0.5 for row in scored] == [
        False,
        True,
        True,
        True,
        False,
        False,
        False,
    ]
    assert [row["n_windows"] for row in scored] == [8_333, 8_334, 1, 1, 1, 0, 0]
    assert [row["worst_window"] for row in scored[1:]] == [
        100_001 - 16,
        0,
        0,
        0,
        None,
        None,
    ]
    assert (
        scored[2]["score"] == pytest.approx(scored[3]["score"])
        and scored[-1]["score"] == 0
    )


def test_model_fit_without_labels_returns_neutral_score(spark):
    docs = documents(spark, ["some words", None])
    untrained_model = fit_toxicity_model(
        docs, make_df(spark, CORPUS_SCHEMAS["labels"], [])
    )
    assert collect_tuples(score_toxicity(docs, untrained_model), "doc_id", "score") == [
        (0, 0.5),
        (1, 0.0),
    ]
