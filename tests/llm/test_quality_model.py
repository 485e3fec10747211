"""Tests for the additive model on known functions and the quality classifier on edge-case rows."""

import numpy as np
import pyarrow as pa
import pytest

from quotemill.llm.additive_model import fit_additive_model
from quotemill.llm.corpus import CORPUS_SCHEMAS
from quotemill.llm.labels import clean_labels
from quotemill.llm.quality_model import (
    FEATURES,
    fit_quality_model,
    score_quality,
    extract_text_features,
)
from tests.helpers import make_df, collect_tuples
from tests.llm.samples import documents, text, with_conflicting_columns


def test_learns_xor_only_with_pairwise_interaction():
    features = np.random.default_rng(1).standard_normal((3_000, 4))
    labels = 1.0 * ((features[:, 1] > 0) != (features[:, 3] > 0))
    main_effects_model, interaction_model = (
        fit_additive_model(features[:2_000], labels[:2_000], n_pairs)
        for n_pairs in (0, 1)
    )

    def compute_accuracy(model) -> float:
        return np.mean((model.probabilities(features[2_000:]) > 0.5) == labels[2_000:])

    assert (1, 3) in interaction_model.tables
    assert (
        compute_accuracy(main_effects_model) < 0.6
        and compute_accuracy(interaction_model) > 0.95
    )


def test_main_effect_learns_interval():
    features = np.random.default_rng(2).uniform(-3, 3, (1_000, 2))
    model = fit_additive_model(features, 1.0 * (abs(features[:, 0]) < 1), pairs=0)
    assert model.probabilities(np.array([[-2.0, 0], [0, 0], [2, 0]])) == pytest.approx(
        [0, 1, 0], abs=0.1
    )


def test_features_match_hand_computed_values():
    features = dict(
        zip(
            FEATURES,
            extract_text_features(pa.array(["go", "go go É#1!\n\ngo go É#1!"]))[1],
        )
    )
    expected = {
        "words": 6,
        "line_length": 3,
        "distinct_words": 2 / 6,
        "commonest_word": 4 / 6,
        "symbols": 2 / 16,
    }
    expected |= {
        "stuttered_words": 2 / 6,
        "repeated_words": 1,
        "duplicate_lines": 0.5,
        "non_ascii": 2 / 16,
    }
    assert {name: features[name] for name in expected} == pytest.approx(expected)


def test_drops_invalid_and_conflicting_labels(spark):
    rows = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 1, 0),
        (2, 0, 0),
        (3, None, 0),
        (None, 1, 0),
        (4, 7, 0),
        (5, 0, None),
    ]
    labels_df = clean_labels(make_df(spark, CORPUS_SCHEMAS["labels"], rows), "quality")
    assert collect_tuples(labels_df, "doc_id", "label") == [(1, 1), (5, 0)]


def test_scores_full_text_of_unseen_and_edge_case_documents(spark):
    def make_noisy_text(seed: int, count: int) -> str:
        return text(seed, count).replace(" ", "### ")

    texts = [
        (text if seed % 2 else make_noisy_text)(seed, 20 + seed) for seed in range(60)
    ]
    docs_df = with_conflicting_columns(documents(spark, [*texts, None]))
    labels_df = make_df(
        spark, CORPUS_SCHEMAS["labels"], [(seed, seed % 2, 0) for seed in range(70)]
    )
    model = fit_quality_model(
        docs_df, with_conflicting_columns(labels_df), max_documents=50
    )
    rows = [
        *[(1, text(101, 50))] * 2,
        (2, f"{text(102, 5_000)} {make_noisy_text(103, 100_000)}"),
        (3, ""),
        (None, None),
    ]
    scored_df = score_quality(with_conflicting_columns(documents(spark, rows)), model)
    clean_score, duplicate_score, noisy_score, empty_score, null_score = (
        score for _, score in collect_tuples(scored_df, "doc_id", "score")
    )
    assert (
        clean_score == duplicate_score > 0.9
        and noisy_score < 0.1
        and 0 <= empty_score == null_score <= 1
    )
    untrained_scores_df = score_quality(
        docs_df, fit_quality_model(docs_df, labels_df.limit(0))
    )
    assert set(collect_tuples(untrained_scores_df, "score")) == {(0.5,)}
