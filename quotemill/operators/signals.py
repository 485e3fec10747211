"""Detect trading signals from technical indicators and measure their forward returns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.numbers import TOLERANCE
from quotemill.functions.rolling import ticker_window, previous_value, expanding_window
from quotemill.operators.indicators import (
    with_bollinger_bands,
    with_moving_averages,
    with_rsi,
)
from quotemill.schemas import BAR_KEY

OVERBOUGHT = 70
OVERSOLD = 30


def find_breakouts(bars: DataFrame) -> DataFrame:
    """Find bars where the close first moves outside the Bollinger bands, with the `side` and `band` crossed."""
    side = F.col("breakout")
    band = F.when(side == "upper", F.col("band_upper")).otherwise(F.col("band_lower"))
    breakouts = _with_breakout(bars).filter(side.isNotNull())
    return breakouts.select(*BAR_KEY, side.alias("side"), "close", band.alias("band"))


def find_crossovers(bars: DataFrame) -> DataFrame:
    """Find bars where the 21-bar SMA crosses the 50-bar SMA, with `direction` set to "up" or "down"."""
    crossovers = _with_crossover(bars).filter(F.col("crossing").isNotNull())
    return crossovers.select(
        *BAR_KEY, F.col("crossing").alias("direction"), "close", "sma_21", "sma_50"
    )


def find_rsi_episodes(bars: DataFrame) -> DataFrame:
    """Find each ticker's runs of consecutive bars in the same RSI `zone` (overbought or oversold)."""
    episode_columns = {
        "episode": F.count("entered_zone").over(expanding_window()),
        "is_newest": F.lead("trade_date").over(ticker_window()).isNull(),
    }
    return (
        _with_rsi_zone(bars)
        .withColumns(episode_columns)
        .filter(F.col("zone").isNotNull())
        .groupBy("ticker", "episode", "zone")
        .agg(
            F.min("trade_date").alias("start_date"),
            F.max("trade_date").alias("end_date"),
            F.count("*").alias("bars"),
            F.when(F.col("zone") == "overbought", F.max("rsi"))
            .otherwise(F.min("rsi"))
            .alias("extreme_rsi"),
            F.bool_or("is_newest").alias("ongoing"),
        )
        .select(
            "ticker", "start_date", "end_date", "zone", "bars", "extreme_rsi", "ongoing"
        )
    )


def compute_signal_returns(
    bars: DataFrame, horizons: tuple[int, ...] = (1, 7)
) -> DataFrame:
    """Compute forward return statistics per signal type and horizon, with `any_bar` as the baseline.

    Periods that contain a stock split are excluded.
    """
    signals = F.array(
        F.lit("any_bar"),
        F.concat(F.lit("band_"), "breakout"),
        F.concat(F.lit("cross_"), "crossing"),
        "entered_zone",
    )

    def build_outcome(horizon: int) -> Column:
        split_count = F.count_if(F.col("stock_splits") > 0).over(
            ticker_window().rowsBetween(1, horizon)
        )
        forward_close = F.when(
            split_count == 0, F.lead("close", horizon).over(ticker_window())
        )
        return F.struct(
            F.lit(horizon).alias("horizon"), forward_close.alias("later_close")
        )

    with_signals = _with_rsi_zone(_with_crossover(_with_breakout(bars)))
    forward_return = F.col("later_close") / F.col("close") - 1
    return (
        with_signals.select(
            "close",
            signals.alias("signals"),
            F.array(*map(build_outcome, horizons)).alias("outcomes"),
        )
        .select("close", "signals", F.inline("outcomes"))
        .filter("close > 0 and later_close > 0")
        .withColumn("signal", F.explode("signals"))
        .filter(F.col("signal").isNotNull())
        .groupBy("signal", "horizon")
        .agg(
            F.count("*").alias("cases"),
            F.avg(forward_return).alias("mean_return"),
            F.stddev_samp(forward_return).alias("std_return"),
            F.avg((F.col("later_close") > F.col("close")).cast("int")).alias(
                "up_share"
            ),
        )
    )


def _with_breakout(bars: DataFrame) -> DataFrame:
    side = _classify_by_bounds(
        F.col("close"), F.col("band_upper"), "upper", F.col("band_lower"), "lower"
    )
    return (
        with_bollinger_bands(bars)
        .withColumn("outside", side)
        .withColumn("breakout", _state_if_changed("outside"))
    )


def _with_crossover(bars: DataFrame) -> DataFrame:
    """Add the `crossing` direction. Equal or null averages neither trigger a crossover nor reset the trend."""
    trend = _classify_by_bounds(
        F.col("sma_21"), F.col("sma_50"), "up", F.col("sma_50"), "down"
    )
    previous_trend = F.last("lead", ignorenulls=True).over(
        ticker_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    with_trend = with_moving_averages(bars, (21, 50)).withColumn("lead", trend)
    return with_trend.withColumn(
        "crossing", F.when(F.col("lead") != previous_trend, F.col("lead"))
    )


def _with_rsi_zone(bars: DataFrame) -> DataFrame:
    zone = _classify_by_bounds(
        F.col("rsi"), F.lit(OVERBOUGHT), "overbought", F.lit(OVERSOLD), "oversold"
    )
    return (
        with_rsi(bars)
        .withColumn("zone", zone)
        .withColumn("entered_zone", _state_if_changed("zone"))
    )


def _classify_by_bounds(
    value: Column, upper: Column, above_label: str, lower: Column, below_label: str
) -> Column:
    return F.when(value - upper > TOLERANCE, above_label).when(
        lower - value > TOLERANCE, below_label
    )


def _state_if_changed(state_col: str) -> Column:
    """Return the value of `state_col` if it differs from the previous bar's, otherwise null."""
    return F.when(
        ~F.col(state_col).eqNullSafe(previous_value(state_col)), F.col(state_col)
    )
