"""Feature engineering for the forecast models.

The order of the steps matters: compute indicators, drop incomplete rows, filter out short histories,
and only then label each row with the next row's close as its target.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.numbers import any_null
from quotemill.functions.rolling import (
    ticker_window,
    count_following_bars,
    unbounded_window,
)
from quotemill.operators.indicators import with_moving_averages, with_rsi
from quotemill.schemas import BAR_KEY, PRICE_COLUMNS

INDICATOR_COLUMNS = ("sma_7", "sma_14", "rsi")
FEATURE_COLUMNS = (*PRICE_COLUMNS, "volume", *INDICATOR_COLUMNS)
MIN_FEATURE_ROWS = 50

# The feature row that a forecast starts from, as an offset back from the latest row.
ANCHOR_OFFSETS = {"latest": 0, "last_labelled": 1}


def with_model_indicators(bars: DataFrame) -> DataFrame:
    """Add the `INDICATOR_COLUMNS`."""
    return with_moving_averages(with_rsi(bars), (7, 14)).select(
        *bars.columns, *INDICATOR_COLUMNS
    )


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a null in any column, whether or not a model uses it."""
    return df.dropna()


def build_features(bars: DataFrame) -> DataFrame:
    """Add the `INDICATOR_COLUMNS` and drop incomplete rows."""
    return drop_incomplete(with_model_indicators(bars))


def build_incremental_features(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Build feature rows for the incoming bars dated after their ticker's last stored bar."""
    is_new = F.col("is_new")
    combined = stored.withColumn("is_new", F.lit(False)).union(
        incoming.select(*stored.columns, F.lit(True))
    )
    last_stored_date = F.max(F.when(~is_new, F.col("trade_date"))).over(
        unbounded_window()
    )
    is_after_stored = F.coalesce(F.col("trade_date") > last_stored_date, F.lit(True))
    extended = combined.withColumn("counts", ~is_new | is_after_stored).filter("counts")
    return build_features(extended).filter(is_new).drop("is_new", "counts")


def filter_sufficient_history(
    features: DataFrame, min_rows: int = MIN_FEATURE_ROWS
) -> DataFrame:
    """Keep only the tickers with at least `min_rows` rows."""
    with_counts = features.withColumn("rows", F.count("*").over(unbounded_window()))
    return with_counts.filter(F.col("rows") >= min_rows).drop("rows")


def with_target(features: DataFrame, horizon: int = 1) -> DataFrame:
    """Add `target` and `target_date` from `horizon` feature rows ahead. Dropped bars do not count as rows."""
    target_sources = {"target": "close", "target_date": "trade_date"}
    return features.withColumns(
        {
            name: F.lead(source, horizon).over(ticker_window())
            for name, source in target_sources.items()
        }
    )


def build_model_dataset(bars: DataFrame, horizon: int = 1) -> DataFrame:
    """Build features and targets for tickers with enough history. The latest rows have a null target."""
    labelled = with_target(filter_sufficient_history(build_features(bars)), horizon)
    return labelled.select(*BAR_KEY, *FEATURE_COLUMNS, "target", "target_date")


def training_rows(bars: DataFrame) -> DataFrame:
    """Return the rows of `build_model_dataset` that have a target."""
    return build_model_dataset(bars).filter(F.col("target").isNotNull())


def with_anchor(df: DataFrame, anchor: str) -> DataFrame:
    """Add a `scored` flag marking the one row per ticker selected by `anchor`."""
    return df.withColumn("scored", count_following_bars() == ANCHOR_OFFSETS[anchor])


def check_forecast_readiness(companies: DataFrame, bars: DataFrame) -> DataFrame:
    """Report whether each company has enough history for a forecast, and which row the model would score."""
    with_indicators = with_model_indicators(bars)
    feature_date = F.when(~any_null(*with_indicators.columns), F.col("trade_date"))
    labelled_date = F.when(
        feature_date < F.max(feature_date).over(unbounded_window()), feature_date
    )
    is_ready = F.count("feature_date") >= MIN_FEATURE_ROWS
    ticker_stats = (
        with_indicators.withColumns(
            {"feature_date": feature_date, "labelled_date": labelled_date}
        )
        .groupBy("ticker")
        .agg(
            F.count("*").alias("bars"),
            F.count("feature_date").alias("feature_rows"),
            is_ready.alias("ready"),
            F.when(is_ready, F.max("labelled_date")).alias("scoring_date"),
            F.when(is_ready, F.max_by("close", "labelled_date")).alias("base_close"),
            F.when(is_ready, F.max("feature_date")).alias("latest_feature_date"),
        )
    )
    readiness = companies.select("ticker").join(ticker_stats, "ticker", "left")
    return readiness.fillna({"bars": 0, "feature_rows": 0, "ready": False})
