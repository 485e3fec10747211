"""Linear models of daily returns, used as baselines for the random forests."""

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.numbers import finite, has_variance
from quotemill.functions.rolling import ticker_window, previous_value
from quotemill.models.features import (
    INDICATOR_COLUMNS,
    MIN_FEATURE_ROWS,
    with_model_indicators,
)
from quotemill.operators.bars import with_returns
from quotemill.schemas import BAR_KEY
from quotemill.session import checkpoint


def predict_autoregressive(
    bars: DataFrame, min_pairs: int = MIN_FEATURE_ROWS - 1
) -> DataFrame:
    """Fit an AR(1) model to each ticker's returns and predict the next close from its latest bar."""
    lagged = with_returns(bars).withColumn(
        "before", F.when(F.col("day_return").isNotNull(), previous_value("day_return"))
    )
    growth_factor = 1 + F.col("intercept") + F.col("slope") * F.col("last_return")
    return (
        lagged.groupBy("ticker")
        .agg(
            F.count("before").alias("pairs"),
            F.regr_slope("day_return", "before").alias("slope"),
            F.regr_intercept("day_return", "before").alias("intercept"),
            F.max("trade_date").alias("base_date"),
            F.max_by("close", "trade_date").alias("base_close"),
            F.max_by("day_return", "trade_date").alias("last_return"),
            has_variance("before").alias("varies"),
        )
        .filter((F.col("pairs") >= min_pairs) & F.col("varies"))
        .withColumn("prediction", F.col("base_close") * growth_factor)
        .drop("last_return", "varies")
    )


def predict_pooled(bars: DataFrame, cutoff: date) -> DataFrame:
    """Fit one model on all tickers before `cutoff` and predict the next return of feature rows on or after it.

    The features are independent of each ticker's price level: recent returns, relative distance from the
    moving averages, and RSI. Returns are not clipped, and missing features are imputed as 0. If the
    training set is empty, the prediction is 0.
    """
    feature_exprs = {
        "return_0": F.col("day_return"),
        "return_1": previous_value("day_return"),
        "over_sma_7": F.try_divide("close", "sma_7") - 1,
        "over_sma_14": F.try_divide("close", "sma_14") - 1,
        "strength": F.col("rsi") / 50 - 1,
    }
    target_exprs = {
        "target": F.lead("day_return").over(ticker_window()),
        "target_date": F.lead("trade_date").over(ticker_window()),
    }
    dataset = checkpoint(
        with_model_indicators(with_returns(bars))
        .withColumns(
            {
                name: F.coalesce(finite(expr), F.lit(0.0))
                for name, expr in feature_exprs.items()
            }
            | target_exprs
        )
        .dropna(subset=[*bars.columns, *INDICATOR_COLUMNS, "target"])
        .select(*BAR_KEY, *target_exprs, *feature_exprs)
    )
    assembled = VectorAssembler(
        inputCols=list(feature_exprs), outputCol="features"
    ).transform(dataset)
    train_df = (
        assembled.filter(F.col("target_date") < cutoff)
        .withColumn("label", finite(F.col("target")))
        .dropna()
    )
    test_df = assembled.filter(F.col("trade_date") >= cutoff)
    if train_df.isEmpty():
        predictions = test_df.withColumn("prediction", F.lit(0.0))
    else:
        predictions = (
            LinearRegression(solver="normal", regParam=1e-5)
            .fit(train_df)
            .transform(test_df)
        )
    return predictions.select(*BAR_KEY, "target", "prediction")
