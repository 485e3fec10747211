"""Price forecasts from one random forest per ticker."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.numbers import round_scaled
from quotemill.functions.rolling import trailing_window
from quotemill.models import features
from quotemill.models.fitting import (
    DEFAULT_MODEL,
    Model,
    per_group,
    predict,
    without_failures,
)
from quotemill.operators.indicators import RSI_PERIOD
from quotemill.operators.joins import salted_join
from quotemill.schemas import BAR_KEY
from quotemill.session import checkpoint

WEEK_STEPS = 7

_PATH_SCHEMA = (
    "step int, base_date date, base_close double, forecast_date date, prediction double, "
    "sma_7 double, sma_14 double, rsi double"
)


@dataclass(frozen=True)
class Forecasts:
    """Checkpointed forecast results. `outcomes` has one row per ticker with enough history."""

    outcomes: DataFrame

    def made(self) -> DataFrame:
        """Return the successful forecasts, each with the `base_date` and `base_close` it starts from."""
        return self.outcomes.filter(F.col("error").isNull()).drop("error")

    def skipped(self, history: DataFrame) -> DataFrame:
        """Return the tickers in `history` without a forecast, with a `reason`: too_little_history or fit_failed."""
        reason = F.when(F.col("error").isNotNull(), "fit_failed").otherwise(
            "too_little_history"
        )
        tickers = (
            history.select("ticker").distinct().join(self.outcomes, "ticker", "left")
        )
        return tickers.filter(F.col("prediction").isNull()).select(
            "ticker", reason.alias("reason")
        )


def forecast_prices(
    bars: DataFrame,
    anchor: str = "last_labelled",
    horizon: int = 1,
    model: Model = DEFAULT_MODEL,
) -> Forecasts:
    """Fit a forest per ticker to predict the close `horizon` feature rows ahead, and score the anchor row.

    The `last_labelled` anchor scores the latest row that has a target. This matches what the daily summary
    has always published, but the prediction is in-sample: it estimates the latest close rather than the
    next one. The `latest` anchor scores the latest row, giving a true out-of-sample forecast.
    """
    dataset = features.with_anchor(features.build_model_dataset(bars, horizon), anchor)
    predictions = predict(
        dataset.withColumn("training", F.col("target").isNotNull()), [model]
    )
    renamed = predictions.withColumnsRenamed(
        {"trade_date": "base_date", "close": "base_close"}
    )
    return Forecasts(
        checkpoint(
            renamed.drop("model", *features.FEATURE_COLUMNS, "target", "target_date")
        )
    )


def with_projection(forecasts: DataFrame, steps: int = WEEK_STEPS) -> DataFrame:
    """Add the published `next_day` and `next_week` prices. `next_week` linearly extrapolates the unrounded change."""
    base_close = F.col("base_close")
    prediction = F.col("prediction")
    next_week = base_close + steps * (prediction - base_close)
    return forecasts.withColumns(
        {"next_day": round_scaled(prediction), "next_week": round_scaled(next_week)}
    )


def forecast_paths(
    bars: DataFrame, steps: int = WEEK_STEPS, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Recursively forecast each ticker's close and indicators for the next `steps` weekdays.

    A predicted bar opens at the previous close, takes its high and low from its open and close, and
    carries the last volume forward.
    """
    with_closes = bars.withColumn(
        "closes", F.collect_list("close").over(trailing_window(RSI_PERIOD))
    )
    dataset = features.with_target(
        features.filter_sufficient_history(features.build_features(with_closes))
    )
    latest_closes = F.when(F.col("target").isNull(), F.col("closes")).alias("closes")

    def forecast_ticker(history: pa.Table) -> dict:
        forest = model.fit_on_demand(history)
        base_bar = bar = history.slice(len(history) - 1).to_pylist()[0]
        path = []
        for step in range(1, steps + 1):
            bar = _build_next_bar(
                bar, forest.predict(np.array([bar[name] for name in model.inputs]))
            )
            path.append(
                {
                    "step": step,
                    "base_date": base_bar["trade_date"],
                    "base_close": base_bar["close"],
                    "forecast_date": np.busday_offset(
                        base_bar["trade_date"], step, roll="backward"
                    ).item(),
                    "prediction": bar["close"],
                    **{name: bar[name] for name in features.INDICATOR_COLUMNS},
                }
            )
        return {name: [row[name] for row in path] for name in path[0]}

    histories = dataset.select(
        *BAR_KEY, *features.FEATURE_COLUMNS, "target", latest_closes
    )
    return without_failures(per_group(histories, forecast_ticker, _PATH_SCHEMA))


def align_to_sessions(
    paths: DataFrame, sessions: DataFrame, steps: int = WEEK_STEPS
) -> DataFrame:
    """Align `forecast_paths` dates to the trading calendar of the exchange in each ticker's suffix.

    A path keeps its weekday dates unless the calendar covers it from the base date through the last step.
    """
    calendars = sessions.groupBy("exchange").agg(
        F.sort_array(F.collect_set("session_date")).alias("dates")
    )
    with_exchange = paths.withColumn(
        "exchange", F.regexp_extract("ticker", r"\.([^.]+)\z", 1)
    )
    future_dates = F.filter("dates", lambda date: date > F.col("base_date"))
    is_covered = (F.size(future_dates) >= steps) & (
        F.get("dates", 0) <= F.col("base_date")
    )
    session_date = F.when(
        is_covered, F.get(future_dates, (F.col("step") - 1).cast("int"))
    ).otherwise(F.col("forecast_date"))
    aligned = salted_join(
        with_exchange, calendars, ["exchange"], "ticker", "left"
    ).withColumn("forecast_date", session_date)
    return aligned.select(paths.columns)


def _build_next_bar(bar: dict, close: float) -> dict:
    """Build the next bar from a predicted close. If prices are flat over the window, carry the RSI forward."""
    closes = np.append(bar["closes"], close)
    changes = np.diff(closes)
    total_abs_change = np.abs(changes).sum()
    return {
        "open": bar["close"],
        "high": max(bar["close"], close),
        "low": min(bar["close"], close),
        "close": close,
        "volume": bar["volume"],
        "sma_7": closes[-7:].mean(),
        "sma_14": closes[-14:].mean(),
        "rsi": (
            100 * (changes.clip(min=0).sum() / total_abs_change)
            if total_abs_change
            else bar["rsi"]
        ),
        "closes": closes[1:],
    }
