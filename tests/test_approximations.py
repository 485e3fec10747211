"""Tests that compare sketches, hashing and clustering with exact results."""

import numpy as np
import pandas as pd
import pytest

from quotemill.models.clusters import CLUSTER_FEATURES, cluster_tickers
from quotemill.operators.market import QUANTILES
from quotemill.operators.peers import find_correlated_peers
from quotemill.plans import (
    archive,
    archive_sql,
    market,
    market_sql,
    responses,
    responses_sql,
)
from tests.helpers import (
    assert_tables_equal,
    get_data_dir,
    bar_date,
    make_df,
    collect_dicts,
    run_sql,
    collect_tuples,
)


@pytest.fixture(params=["sample", "odd"])
def tables(request, odd_dir):
    return odd_dir if request.param == "odd" else get_data_dir("sf0.01")


def test_approx_quantiles_are_observed_returns_within_rank_error(spark, tables):
    returns = (
        run_sql(market_sql.DAILY_RETURNS, tables).to_pandas().sort_values("day_return")
    )
    returns_by_period = dict(
        list(returns.groupby(returns["trade_date"].astype(str).str[:7]))
    ) | {"all": returns}
    rows = collect_dicts(market.approx_return_quantiles(spark, tables), "period")
    assert [row["period"] for row in rows] == list(returns_by_period)
    for row in rows:
        values = returns_by_period[row["period"]]["day_return"].to_numpy()
        assert row["observations"] == len(values)
        for name, quantile in QUANTILES.items():
            ranks = np.flatnonzero(np.abs(values - row[name]) < 1e-12) + 1
            assert (
                np.abs(ranks - quantile * len(values)).min() <= 0.001 * len(values) + 1
            )


def test_approx_news_reach_is_within_tolerance(spark, tables):
    approx = collect_dicts(responses.approx_news_reach(spark, tables), "period")
    for row, exact in zip(
        approx,
        collect_dicts(run_sql(responses_sql.EXACT_NEWS_REACH, tables), "period"),
        strict=True,
    ):
        assert (row.pop("period"), row["sightings"]) == (
            exact.pop("period"),
            exact["sightings"],
        )
        assert row == pytest.approx(exact, rel=0.03)


def test_approx_unscored_words_includes_frequent_and_excludes_rare_tokens(
    spark, tables
):
    exact = (
        run_sql(archive_sql.ALL_UNSCORED_WORDS, tables)
        .to_pandas()
        .set_index("token")["occurrences"]
    )
    approx = archive.approx_unscored_words(spark, tables).toPandas().set_index("token")
    frequencies = exact / exact.sum()
    assert set(approx["total_tokens"]) == {exact.sum()}
    assert (
        set(exact[frequencies >= 0.002].index)
        <= set(approx.index)
        <= set(exact[frequencies >= 0.001].index)
    )
    assert (approx["occurrences"] - exact).abs().max() <= 0.001 * exact.sum()


def test_approx_peers_have_exact_values_and_high_recall(spark):
    keys = ["quarter_start", "ticker_a", "ticker_b"]
    exact = (
        run_sql(market_sql.ALL_CORRELATED_PEERS, get_data_dir("sf0.01"))
        .to_pandas()
        .set_index(keys)
    )
    approx = (
        market.approx_correlated_peers(spark, get_data_dir("sf0.01"))
        .toPandas()
        .set_index(keys)
    )
    assert approx.index.is_unique and len(approx) >= 0.95 * len(exact) > 0
    np.testing.assert_allclose(approx, exact.loc[approx.index])


@pytest.mark.parametrize("band_bits", [None, 14, 18])
def test_finds_peers_near_threshold_with_duplicate_and_constant_series(
    spark, band_bits
):
    rng = np.random.default_rng(5)
    sector_returns = rng.normal(size=60) + 0.45 * rng.normal(size=(100, 60))
    series = np.vstack(
        [
            sector_returns,
            np.tile(rng.normal(size=60), (20, 1)),
            rng.normal(size=(60, 60)),
        ]
    )
    rows = [
        (f"T{i:03d}", bar_date(offset), value)
        for i, values in enumerate([*series, [0.01] * 60, sector_returns[0][:39]])
        for offset, value in enumerate(values, 1)
    ]
    returns = make_df(spark, "ticker string, trade_date date, day_return double", rows)
    peers = find_correlated_peers(returns, band_bits=band_bits)
    exact = {
        (f"T{a:03d}", f"T{b:03d}")
        for a, b in np.argwhere(np.triu(np.corrcoef(series), 1) >= 0.85)
    }
    approx = set(collect_tuples(peers, "ticker_a", "ticker_b"))
    assert approx <= exact and len(approx) >= 0.95 * len(exact) > 400


def test_clusters_are_compact_and_deterministic(spark, tables, configure):
    clustered = market.ticker_clusters(spark, tables)
    assert_tables_equal(
        clustered.drop("cluster"), run_sql(market_sql.TICKER_TRAITS, tables)
    )
    pdf = clustered.toPandas()
    points = pdf[list(CLUSTER_FEATURES)].apply(
        lambda feature: (feature - feature.mean()) / feature.std()
    )
    centroids = points.groupby(pdf["cluster"]).mean()
    distances = pd.DataFrame(
        {
            cluster: ((points - centroid) ** 2).sum(axis=1)
            for cluster, centroid in centroids.iterrows()
        }
    )
    assert set(centroids.index) <= set(range(8))
    assert (distances.idxmin(axis=1) == pdf["cluster"]).mean() >= 0.95
    assert distances.min(axis=1).sum() <= (points**2).to_numpy().sum() / 2
    configure({"spark.sql.shuffle.partitions": "13"})
    assert collect_tuples(
        market.ticker_clusters(spark, tables), "ticker", "cluster"
    ) == collect_tuples(clustered, "ticker", "cluster")


def test_clustering_treats_constant_and_non_finite_features_as_mean(spark):
    schema = "ticker string, " + ", ".join(
        f"{name} double" for name in CLUSTER_FEATURES
    )
    features = make_df(
        spark,
        schema,
        [*((ticker, 0.1, 0.2, 0.3) for ticker in "ABC"), ("D", np.inf, np.nan, 0.3)],
    )
    assert collect_tuples(cluster_tickers(features), "cluster") == [(0,)] * 4
