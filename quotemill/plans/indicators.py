"""Queries for technical indicators and trading signals over each ticker's full history."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.jobs.loads import IndicatorTable
from quotemill.operators import indicators, signals
from quotemill.plans.inputs import load_bars, load_feed_bars, load_stored_bars
from quotemill.schemas import BAR_KEY
from quotemill.session import unique_run_path


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute simple moving averages of the close over 7, 14, 20, 21 and 50 bars; null until the window is full."""
    return indicators.with_moving_averages(_load_closes(spark, data_dir))


def price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's close and its change from the previous close."""
    return indicators.with_change(_load_closes(spark, data_dir))


def avg_gain_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average gain and average loss over a rolling 14-bar window."""
    return indicators.with_gains_and_losses(_load_closes(spark, data_dir)).drop(
        "close", "change"
    )


def relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar relative strength index (RSI) and its components using simple averages."""
    return indicators.with_rsi(_load_closes(spark, data_dir)).drop("close")


def rolling_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample standard deviation of the close over a rolling 20-bar window."""
    return indicators.with_rolling_std(_load_closes(spark, data_dir))


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-bar SMA and standard deviation, with Bollinger bands at two standard deviations."""
    return indicators.with_bollinger_bands(_load_closes(spark, data_dir))


def smoothed_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute EMAs, MACD and smoothed RSI for each bar with a non-null close."""
    return indicators.compute_smoothed_indicators(load_stored_bars(spark, data_dir))


def indicators_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the indicator table from stored history, update it from the feed and return the recomputed rows."""
    table = IndicatorTable(spark, unique_run_path(spark, "indicators"))
    table.rebuild(load_bars(spark, data_dir))
    return table.update(load_feed_bars(spark, data_dir))


def band_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which the close first breaks out of its Bollinger bands."""
    return signals.find_breakouts(load_bars(spark, data_dir))


def sma_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which the 21-bar SMA crosses the 50-bar SMA."""
    return signals.find_crossovers(load_bars(spark, data_dir))


def rsi_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive overbought or oversold bars for each ticker."""
    return signals.find_rsi_episodes(load_bars(spark, data_dir))


def signal_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize 1-bar and 7-bar forward returns by signal type, with all bars as a baseline."""
    return signals.compute_signal_returns(load_bars(spark, data_dir))


def _load_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_bars(spark, data_dir).select(*BAR_KEY, "close")
