"""Tests for the Spark forecasting jobs, covering input row selection and out-of-sample accuracy."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quotemill.models import baselines, features
from quotemill.models.features import FEATURE_COLUMNS
from quotemill.models.forecasts import forecast_paths, forecast_prices, with_projection
from quotemill.models.store import ModelStore
from quotemill.plans import forecasts, forecasts_sql
from tests.helpers import (
    assert_tables_equal,
    make_bars_df,
    collect_column,
    get_data_dir,
    bar_date,
    make_df,
    collect_dicts,
    run_sql,
    get_shuffled_columns,
    collect_tuples,
)


def generate_random_walk(length: int, seed: int = 0) -> list[float]:
    return (
        20 * np.exp(np.random.default_rng(seed).normal(0, 0.02, length).cumsum())
    ).tolist()


def is_mostly_within_tolerance(
    values: pd.Series, reference: pd.Series, rel_tol: float
) -> bool:
    return (values / reference - 1).abs().between(
        0, rel_tol, inclusive="right"
    ).mean() > 0.5


@pytest.fixture(scope="module")
def sample_dir():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="module")
def matrix(sample_dir):
    """Return the training matrix for the sample dataset, computed with the reference SQL."""
    return (
        run_sql(forecasts_sql.TRAINING_MATRIX, sample_dir)
        .to_pandas()
        .sort_values(["ticker", "trade_date"])
    )


def test_weekly_projection_extrapolates_unrounded_price_change(spark):
    projected = with_projection(
        make_df(spark, "base_close double, prediction double", [(30, 30.126)])
    )
    assert collect_tuples(projected, "next_day", "next_week") == [(30.13, 30.88)]


@pytest.mark.parametrize(
    ("anchor", "rows_ahead", "expected"),
    [("last_labelled", 1, (49, 62)), ("latest", 1, (49, 63)), ("latest", 7, (43, 63))],
)
def test_anchor_selects_row_to_score(spark, anchor, rows_ahead, expected):
    predictions = forecast_prices(
        make_bars_df(spark, range(1, 64)), anchor, rows_ahead
    ).made()
    assert collect_tuples(predictions, "training_rows", "base_close") == [expected]


def test_skipped_tickers_are_reported_without_affecting_others(spark):
    valid_closes = generate_random_walk(90)
    overflowing_closes = [close * 4e305 for close in valid_closes]
    bars = make_bars_df(
        spark,
        SHORT=range(1, 63),
        FLAT=[5] * 90,
        HUGE=overflowing_closes,
        A=valid_closes,
    ).orderBy(F.rand(1))
    result = forecast_prices(bars)
    reasons = [
        ("FLAT", "too_little_history"),
        ("HUGE", "fit_failed"),
        ("SHORT", "too_little_history"),
    ]
    assert collect_tuples(result.skipped(bars), "ticker", "reason") == reasons
    assert collect_dicts(result.made()) == collect_dicts(
        forecast_prices(make_bars_df(spark, valid_closes)).made()
    )


def test_out_of_sample_forecasts_stay_near_last_close(spark, sample_dir, matrix):
    next_day = (
        forecasts.forest_forecast_latest(spark, sample_dir)
        .toPandas()
        .set_index("ticker")
    )
    assert (
        next_day["base_date"].to_dict()
        == matrix.groupby("ticker")["target_date"].last().to_dict()
    )
    assert (next_day["range_low"] < next_day["range_high"]).mean() > 0.5
    assert is_mostly_within_tolerance(
        next_day["prediction"], next_day["base_close"], 0.03
    )
    next_week = (
        forecasts.forest_week_ahead(spark, sample_dir).toPandas().set_index("ticker")
    )
    assert (
        next_week["training_rows"].to_dict()
        == (matrix.groupby("ticker").size() - 6).to_dict()
    )
    assert (
        next_week["prediction"]
        .between(next_week["target_min"], next_week["target_max"])
        .all()
    )
    assert is_mostly_within_tolerance(
        next_week["prediction"], next_week["base_close"], 0.08
    )


def test_close_has_highest_feature_importance(spark, sample_dir, matrix):
    importances = forecasts.forest_feature_importance(spark, sample_dir).toPandas()
    by_ticker = importances.pivot(
        index="ticker", columns="feature", values="importance"
    )
    assert by_ticker.shape == (matrix["ticker"].nunique(), 8)
    np.testing.assert_allclose(by_ticker.sum(axis=1), 1)
    assert by_ticker.mean().idxmax() == "close"
    assert by_ticker.mean()[["volume", "rsi"]].sum() < 0.2


def test_saved_forests_predict_near_close_on_first_unseen_bar(spark, sample_dir):
    predictions = forecasts.forest_saved_scoring(spark, sample_dir).toPandas()
    first_bars = predictions.sort_values("trade_date").groupby("ticker").first()
    assert (predictions["trade_date"] > predictions["trained_through"]).all()
    assert is_mostly_within_tolerance(
        first_bars["prediction"], first_bars["close"], 0.05
    )


def test_recursive_forecast_recomputes_indicators_from_predictions(spark):
    closes = generate_random_walk(90)
    path = forecast_paths(make_bars_df(spark, closes))
    predictions = collect_column(path, "prediction", "step")
    assert collect_tuples(
        forecast_prices(make_bars_df(spark, closes), "latest").made(), "prediction"
    ) == [(predictions[0],)]
    assert collect_column(path, "forecast_date", "step") == [
        bar_date(i) for i in (93, 94, 95, 96, 97, 100, 101)
    ]
    expected_features = features.build_features(
        make_bars_df(spark, closes + predictions)
    )
    for name in features.INDICATOR_COLUMNS:
        assert collect_column(path, name, "step") == pytest.approx(
            collect_column(expected_features, name)[-7:]
        )


def test_pooled_model_beats_chance_out_of_sample(spark, sample_dir):
    predictions = forecasts.pooled_return_model(spark, sample_dir)
    expected = run_sql(
        f"FROM ({forecasts_sql.NEXT_RETURNS}) WHERE trade_date >= '2024-01-01'",
        sample_dir,
    )
    assert_tables_equal(predictions.drop("prediction"), expected)
    pdf = predictions.toPandas()
    assert pdf["prediction"].corr(pdf["target"]) > 0.05
    assert np.linalg.norm(pdf["prediction"] - pdf["target"]) < 1.01 * np.linalg.norm(
        pdf["target"]
    )


def test_pooled_model_has_no_lookahead_bias(spark):
    closes = generate_random_walk(120)
    original, perturbed = (
        collect_column(
            baselines.predict_pooled(
                make_bars_df(spark, closes[:105] + future_closes), bar_date(100)
            ),
            "prediction",
        )
        for future_closes in (closes[105:], generate_random_walk(15, seed=1))
    )
    assert original[:6] == pytest.approx(perturbed[:6])
    assert original[6:] != pytest.approx(perturbed[6:])


def test_pooled_model_distinguishes_between_extreme_returns(spark):
    history = [20 + i / 100 for i in range(99)]
    bars = make_bars_df(
        spark,
        WALK=generate_random_walk(99),
        A=[*history, 1.2 * history[-1], 1],
        B=[*history, 1.4 * history[-1], 1],
    )
    prediction_a, prediction_b = collect_column(
        baselines.predict_pooled(bars, bar_date(100)), "prediction", "ticker"
    )
    assert abs(prediction_a - prediction_b) > 1e-4


def test_backtest_uses_all_walk_forward_forecasts(spark):
    data_dir = get_data_dir("sf0.001")
    backtest = forecasts.forecast_backtest(spark, data_dir)
    columns = ["ticker", "trade_date", "close", "prediction"]
    assert_tables_equal(
        backtest.select(columns),
        forecasts.forest_walk_forward(spark, data_dir).select(columns),
    )


def test_recursive_forecast_dates_follow_exchange_calendar(spark, sample_dir):
    paths = forecasts.forest_recursive_week(spark, sample_dir).toPandas()
    calendar_sql = "SELECT DISTINCT exchange, session_date FROM exchange_sessions ORDER BY session_date"
    sessions = run_sql(calendar_sql, sample_dir).to_pandas()
    assert len(paths)
    for (ticker, base_date), path in paths.sort_values("step").groupby(
        ["ticker", "base_date"]
    ):
        next_sessions = sessions[
            (sessions["exchange"] == ticker.rpartition(".")[2])
            & (sessions["session_date"] > base_date)
        ]
        assert (
            path["forecast_date"].tolist() == next_sessions["session_date"].tolist()[:7]
        )


def test_pooled_model_predicts_zero_return_without_training_data(spark):
    assert set(
        collect_column(
            baselines.predict_pooled(
                make_bars_df(spark, generate_random_walk(30)), bar_date(1)
            ),
            "prediction",
        )
    ) == {0}


def test_training_preserves_parallelism_after_shuffle_by_ticker(spark, configure):
    num_partitions = 2 * spark.sparkContext.defaultParallelism
    configure({"spark.sql.shuffle.partitions": str(num_partitions)})
    assert (
        forecast_prices(
            make_bars_df(spark, generate_random_walk(70))
        ).outcomes.rdd.getNumPartitions()
        >= num_partitions
    )


def test_scoring_does_not_shuffle_saved_forests(spark, configure, tmp_path):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    bars = make_bars_df(
        spark,
        A=generate_random_walk(70),
        HUGE=[close * 4e305 for close in generate_random_walk(70)],
    )
    store = ModelStore(spark, str(tmp_path / "modelos de ações"))
    assert collect_dicts(store.score(features.build_features(bars))) == []
    store.fit(features.training_rows(bars))
    scored = store.score(features.build_features(bars))
    shuffled_columns = get_shuffled_columns(scored)
    assert "close" in shuffled_columns and not shuffled_columns & {
        "roots",
        "feature",
        "value",
        "left",
    }
    assert collect_tuples(scored, "ticker", "trade_date") == [
        ("A", bar_date(i)) for i in range(14, 71)
    ]
