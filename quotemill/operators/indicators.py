"""Technical indicators on closing prices. When chained, they share one shuffle and one sort."""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.rolling import (
    count_following_bars,
    previous_value,
    rolling_mean,
    rolling_std,
)
from quotemill.schemas import BAR_KEY
from quotemill.session import spread

SMA_PERIODS = (7, 14, 20, 21, 50)
RSI_PERIOD = 14
BAND_PERIOD = 20
BAND_WIDTH = 2

# Indicators updated incrementally as bars arrive, and the longest lookback any of them needs.
TRACKED_INDICATORS = ("sma_7", "sma_14", "sma_50", "rsi", "band_upper", "band_lower")
TRACKED_LOOKBACK_BARS = 50
TRACKED_SCHEMA = "ticker string, trade_date date, " + ", ".join(
    f"{name} double" for name in ("close", *TRACKED_INDICATORS)
)

_SMOOTHED_SCHEMA = (
    "ticker string, trade_date date, ema_12 double, ema_26 double, macd double, macd_signal double, "
    "smoothed_rsi double"
)


def with_moving_averages(
    bars: DataFrame, periods: tuple[int, ...] = SMA_PERIODS
) -> DataFrame:
    """Add `sma_<n>`, the mean of the last n closes, for each period."""
    return bars.withColumns(
        {f"sma_{period}": rolling_mean("close", period) for period in periods}
    )


def with_change(bars: DataFrame) -> DataFrame:
    """Add `change`, the close minus the previous close."""
    return bars.withColumn("change", F.col("close") - previous_value("close"))


def with_gains_and_losses(bars: DataFrame, period: int = RSI_PERIOD) -> DataFrame:
    """Add `avg_gain` and `avg_loss`, the simple moving averages of gains and losses. A null change counts as 0."""
    gain = F.greatest("change", F.lit(0.0))
    loss = F.greatest(0.0 - F.col("change"), F.lit(0.0))
    means = {
        "avg_gain": rolling_mean("gain", period),
        "avg_loss": rolling_mean("loss", period),
    }
    return (
        with_change(bars)
        .withColumns({"gain": gain, "loss": loss})
        .withColumns(means)
        .drop("gain", "loss")
    )


def with_rsi(bars: DataFrame, period: int = RSI_PERIOD) -> DataFrame:
    """Add `rsi`, the relative strength index: 100 if there are only gains, null if the price is flat."""
    gain_ratio = F.try_divide("avg_gain", F.col("avg_gain") + F.col("avg_loss"))
    return with_gains_and_losses(bars, period).withColumn("rsi", 100 * gain_ratio)


def with_rolling_std(bars: DataFrame, period: int = BAND_PERIOD) -> DataFrame:
    """Add `std_<n>`, the sample standard deviation of the last n closes."""
    return bars.withColumn(f"std_{period}", rolling_std("close", period))


def with_bollinger_bands(
    bars: DataFrame, period: int = BAND_PERIOD, num_std: float = BAND_WIDTH
) -> DataFrame:
    """Add the Bollinger bands `band_upper` and `band_lower`, with their moving average and standard deviation."""
    middle_band = F.col(f"sma_{period}")
    offset = num_std * F.col(f"std_{period}")
    bars_with_stats = with_rolling_std(with_moving_averages(bars, (period,)), period)
    return bars_with_stats.withColumns(
        {"band_upper": middle_band + offset, "band_lower": middle_band - offset}
    )


def with_tracked_indicators(bars: DataFrame) -> DataFrame:
    """Add the `TRACKED_INDICATORS` columns."""
    return with_bollinger_bands(
        with_moving_averages(with_rsi(bars), (7, 14, 50))
    ).select(*bars.columns, *TRACKED_INDICATORS)


def compute_latest_indicators(bars: DataFrame) -> DataFrame:
    """Return each ticker's latest bar with `TRACKED_INDICATORS`, computed over only the required lookback."""
    recent_bars = bars.withColumn("later_bars", count_following_bars()).where(
        F.col("later_bars") < TRACKED_LOOKBACK_BARS
    )
    return (
        with_tracked_indicators(recent_bars).where("later_bars = 0").drop("later_bars")
    )


def compute_smoothed_indicators(bars: DataFrame) -> DataFrame:
    """Compute exponential moving averages, MACD and Wilder's RSI for every bar with a non-null close.

    These indicators are recursive and cannot be expressed as window functions, so they are computed
    per ticker with `applyInArrow`.
    """
    closes = bars.where(F.col("close").isNotNull()).select(*BAR_KEY, "close")
    return (
        spread(closes, "ticker")
        .groupBy("ticker")
        .applyInArrow(_smooth_ticker, _SMOOTHED_SCHEMA)
    )


def _smooth_ticker(bars: pa.Table) -> pa.Table:
    bars = bars.sort_by("trade_date")
    close = bars["close"].to_numpy()
    fast_ema = _exponential_moving_average(close, 2 / (12 + 1))
    slow_ema = _exponential_moving_average(close, 2 / (26 + 1))
    rsi = np.full(len(close), np.nan)
    if len(close) > RSI_PERIOD:
        avg_gain, avg_loss = (
            _wilder_mean(np.maximum(sign * np.diff(close), 0)) for sign in (1, -1)
        )
        np.divide(
            avg_gain,
            avg_gain + avg_loss,
            out=rsi[RSI_PERIOD:],
            where=avg_gain + avg_loss > 0,
        )
    return pa.table(
        {
            "ticker": bars["ticker"].cast(pa.string()),
            "trade_date": bars["trade_date"],
            "ema_12": fast_ema,
            "ema_26": slow_ema,
            "macd": fast_ema - slow_ema,
            "macd_signal": _exponential_moving_average(
                fast_ema - slow_ema, 2 / (9 + 1)
            ),
            "smoothed_rsi": pa.array(100 * rsi, from_pandas=True),
        }
    )


def _wilder_mean(values: np.ndarray) -> np.ndarray:
    """Apply Wilder's smoothing: the simple mean of the first period, then one output per remaining value."""
    return _exponential_moving_average(
        np.append(values[:RSI_PERIOD].mean(), values[RSI_PERIOD:]), 1 / RSI_PERIOD
    )


def _exponential_moving_average(values: np.ndarray, alpha: float) -> np.ndarray:
    """Return the EMA with smoothing factor `alpha`, seeded with the first value."""
    return pd.Series(values).ewm(alpha=alpha, adjust=False).mean().to_numpy()
