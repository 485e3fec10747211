"""Queries that prepare, fit and evaluate the price models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.models import baselines, evaluation, features
from quotemill.models.backtest import backtest
from quotemill.models.forecasts import (
    WEEK_STEPS,
    forecast_paths,
    forecast_prices,
    align_to_sessions,
    with_projection,
)
from quotemill.models.store import ModelStore
from quotemill.operators.news_prices import with_asof_sentiment
from quotemill.plans.inputs import (
    load_bars,
    load_companies,
    load_feed_bars,
    load_asof_totals,
    load_stored_bars,
)
from quotemill.schemas import BAR_KEY
from quotemill.session import unique_run_path
from quotemill.sources.reports import report_skipped_rows
from quotemill.sources.tables import read_table

# Train/test split: the pooled model is trained on days before this date and scored on the rest.
POOLED_CUTOFF = date(2024, 1, 1)

_BASE_COLUMNS = ("base_date", "base_close")


def complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars with no missing values."""
    return features.drop_incomplete(load_bars(spark, data_dir))


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature rows: complete bars with two moving averages and the RSI."""
    return features.build_features(load_bars(spark, data_dir))


def min_history_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature rows of tickers with enough history for a forecast."""
    return features.filter_sufficient_history(model_features(spark, data_dir))


def next_close_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature row's close, with the next row's close and date as the target."""
    return features.with_target(
        model_features(spark, data_dir).select(*BAR_KEY, "close")
    )


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the random forest training dataset: eight features and the next close as the target."""
    return features.training_rows(load_bars(spark, data_dir))


def scoring_row(
    spark: SparkSession, data_dir: str, anchor: str = "last_labelled"
) -> DataFrame:
    """Return the feature row used for each ticker's forecast."""
    dataset = features.with_anchor(
        features.build_model_dataset(load_bars(spark, data_dir)), anchor
    )
    return dataset.filter("scored").select(*BAR_KEY, *features.FEATURE_COLUMNS)


def model_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each company has enough history for a forecast, and which row would be scored."""
    return features.check_forecast_readiness(
        load_companies(spark, data_dir), load_bars(spark, data_dir)
    )


def forest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's forecast as published by the daily job, scored on the latest training row."""
    forecasts = with_projection(_build_forecasts(spark, data_dir, "last_labelled"))
    return forecasts.select(
        "ticker", "training_rows", *_BASE_COLUMNS, "prediction", "next_day", "next_week"
    )


def forest_forecast_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next day out of sample from each ticker's latest feature row, with a range from the trees' spread."""
    forecasts = with_projection(_build_forecasts(spark, data_dir, "latest"))
    return forecasts.select(
        "ticker",
        *_BASE_COLUMNS,
        "prediction",
        "range_low",
        "range_high",
        "next_day",
        "next_week"
    )


def forest_week_ahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each ticker's close seven bars ahead directly, instead of extrapolating a one-day forecast."""
    forecasts = _build_forecasts(spark, data_dir, "latest", WEEK_STEPS)
    return forecasts.select(
        "ticker",
        "training_rows",
        *_BASE_COLUMNS,
        "target_min",
        "target_max",
        "prediction"
    )


def forest_recursive_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each ticker's next seven session closes recursively, feeding each prediction back into the features."""
    return align_to_sessions(
        forecast_paths(load_bars(spark, data_dir)),
        read_table(spark, data_dir, "exchange_sessions"),
    )


def forest_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-sample predictions and errors from walk-forward validation with quarterly refits."""
    return evaluation.walk_forward(training_matrix(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest trading each ticker on its out-of-sample forecasts, net of costs, against buy-and-hold."""
    return backtest(forest_walk_forward(spark, data_dir), load_bars(spark, data_dir))


def forest_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate six hyperparameter settings on the latest 20% of each ticker's rows and flag the best."""
    return evaluation.tune(training_matrix(spark, data_dir))


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the importance of the eight features in each ticker's forest."""
    return evaluation.input_importance(training_matrix(spark, data_dir))


def forest_with_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holdout predictions with and without news sentiment to test whether it improves the forecast."""
    dataset = with_asof_sentiment(
        training_matrix(spark, data_dir), load_asof_totals(spark, data_dir)
    )
    sentiment = F.col("score").alias("sentiment")
    return evaluation.compare_with_sentiment(
        dataset.select(*BAR_KEY, *features.FEATURE_COLUMNS, "target", sentiment)
    )


def forest_saved_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save forests on the stored history, then score newer feed bars using only the saved models."""
    path = unique_run_path(spark, "models")
    ModelStore(spark, path).fit(training_matrix(spark, data_dir))
    new_features = features.build_incremental_features(
        load_stored_bars(spark, data_dir), load_feed_bars(spark, data_dir)
    )
    return ModelStore(spark, path).score(new_features)


def linear_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each ticker's next close with an AR(1) model of its daily returns."""
    return baselines.predict_autoregressive(load_bars(spark, data_dir))


def weekly_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear baseline's day and week forecasts in published form, for comparison with the forests."""
    forecasts = with_projection(linear_baseline(spark, data_dir))
    return forecasts.select(
        "ticker", *_BASE_COLUMNS, "prediction", "next_day", "next_week"
    )


def pooled_return_model(
    spark: SparkSession, data_dir: str, cutoff: date = POOLED_CUTOFF
) -> DataFrame:
    """Predict next-day returns with one model across all tickers, so that short histories also get forecasts."""
    return baselines.predict_pooled(load_bars(spark, data_dir), cutoff)


def _build_forecasts(
    spark: SparkSession, data_dir: str, anchor: str, rows_ahead: int = 1
) -> DataFrame:
    forecasts = forecast_prices(load_bars(spark, data_dir), anchor, rows_ahead)
    report_skipped_rows(
        forecasts.skipped(read_table(spark, data_dir, "price_history")),
        "skipped_forecasts",
    )
    return forecasts.made()
