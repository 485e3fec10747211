"""Test fitted word weights against the closed-form ridge regression solution. Headlines are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest

from quotemill.models.word_weights import fit_word_weights, build_headline_samples
from quotemill.operators.mentions import NameIndex
from quotemill.plans import archive, inputs
from quotemill.sources.tables import read_tables
from tests.helpers import (
    parse_utc,
    make_bars_df,
    get_data_dir,
    make_df,
    collect_dicts,
    collect_tuples,
)


def assert_optimal_weights(weights_df, samples: list[dict]) -> None:
    token_counts = Counter(token for sample in samples for token in sample["tokens"])
    vocabulary = sorted(token for token, count in token_counts.items() if count >= 10)
    design_matrix = np.array(
        [
            [token in sample["tokens"] for token in vocabulary] + [1.0]
            for sample in samples
        ]
    )
    penalty = np.diag([0.01 * len(samples)] * len(vocabulary) + [0])
    *weights, intercept = np.linalg.solve(
        design_matrix.T @ design_matrix + penalty,
        design_matrix.T @ [sample["outcome"] for sample in samples],
    )
    expected = [
        (token, token_counts[token], weight, intercept)
        for token, weight in zip(vocabulary, weights)
    ]
    assert collect_tuples(weights_df, *weights_df.columns) == [
        pytest.approx(row, abs=1e-4) for row in expected
    ]


def test_samples_pair_headline_tokens_with_next_bar_direction(spark):
    headlines = [
        ("2023-01-01 23:59", "Sobe, SOBE muito!"),
        ("2023-01-02 00:00", "parado"),
        ("2023-01-03 12:00", "?"),
        ("2023-01-04 12:00", "sem barra"),
        ("2022-12-31 12:00", "sem retorno"),
        ("2023-01-01 12:00", ""),
    ]
    rows = [
        (article_id, "A", parse_utc(timestamp), title)
        for article_id, (timestamp, title) in enumerate(headlines)
    ] + [(9, "A", None, "sem data")]
    mentions = make_df(
        spark,
        "article_id bigint, ticker string, published_at timestamp, title string",
        rows,
    )
    samples = collect_dicts(
        build_headline_samples(mentions, make_bars_df(spark, [10, 11, 11, 9])),
        "outcome",
    )
    assert [tuple(sample.values()) for sample in samples] == [
        ([], -1),
        (["parado"], 0),
        (["sobe", "muito"], 1),
    ]


def test_weights_are_optimal_on_sample_dataset(spark):
    data_dir = get_data_dir("sf0.01")
    articles, companies = read_tables(spark, data_dir, "articles", "companies")
    samples = build_headline_samples(
        NameIndex(companies).ticker_mentions(articles),
        inputs.load_bars(spark, data_dir),
    )
    weights_df = archive.lexicon_from_returns(spark, data_dir)
    assert weights_df.count() > 20
    assert_optimal_weights(weights_df, collect_dicts(samples))


def test_weights_are_optimal_when_vocabulary_exceeds_max_vector_tokens(spark):
    rng = random.Random(1)
    samples = [
        {
            "tokens": rng.sample("abcd", rng.randint(0, 3)),
            "outcome": rng.choice([-1, 1]),
        }
        for _ in range(2_000)
    ]
    for i, sample in enumerate(samples[:80]):
        sample["tokens"].append(f"rare{i // 12}")
    samples_df = make_df(spark, "tokens array<string>, outcome double", samples)
    assert_optimal_weights(fit_word_weights(samples_df, max_vector_tokens=4), samples)


def test_fit_converges_in_few_jobs_with_skewed_token_frequencies(spark):
    rng = random.Random(1)
    samples = [
        {"tokens": rng.sample("abcd", 2), "outcome": rng.choice([-1, 1])}
        for _ in range(30_000)
    ]
    for sample in samples:
        sample["tokens"].append(f"name{int(rng.paretovariate(0.7))}")
    spark.sparkContext.setJobGroup("word_weights", "Fit word weights")
    try:
        weights_df = fit_word_weights(
            make_df(spark, "tokens array<string>, outcome double", samples)
        )
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (
        len(spark.sparkContext.statusTracker().getJobIdsForGroup("word_weights")) < 60
    )
    assert_optimal_weights(weights_df, samples)
