"""Data quality checks for provider quotes and stored price histories."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.numbers import any_null, finite
from quotemill.functions.rolling import previous_value
from quotemill.schemas import BAR_KEY, PRICE_COLUMNS


def validate_quotes(feed: DataFrame) -> DataFrame:
    """Add a `reason` column naming the first failed validation check, or null for valid rows."""
    reason = (
        F.when(F.col("bar_ts").isNull(), "no_time")
        .when(
            any_null(*(finite(F.col(name)) for name in PRICE_COLUMNS), "volume"),
            "missing_value",
        )
        .when(F.least(*PRICE_COLUMNS) <= 0, "bad_price")
        .when(F.col("volume") < 0, "bad_volume")
        .when(
            (F.col("high") < F.greatest(*PRICE_COLUMNS))
            | (F.col("low") > F.least(*PRICE_COLUMNS)),
            "bad_range",
        )
    )
    return feed.withColumn("reason", reason)


def find_gaps(price_history: DataFrame) -> DataFrame:
    """Find gaps where trading sessions are missing between a ticker's consecutive stored dates.

    The exchange is taken from the ticker suffix, and its sessions are the dates on which any of its
    tickers has a row. Sessions are numbered so that gap sizes can be computed by subtraction.
    """
    exchange = F.when(
        F.col("ticker").contains("."), F.substring_index("ticker", ".", -1)
    ).otherwise("")
    ticker_dates = price_history.select(*BAR_KEY, exchange.alias("exchange"))
    session_number = (
        F.row_number()
        .over(Window.partitionBy("exchange").orderBy("trade_date"))
        .cast("bigint")
    )
    sessions = (
        ticker_dates.select("exchange", "trade_date")
        .distinct()
        .withColumn("session", session_number)
    )
    return (
        ticker_dates.distinct()
        .join(sessions, ["exchange", "trade_date"])
        .select(
            "ticker",
            previous_value("trade_date").alias("last_before"),
            F.col("trade_date").alias("first_after"),
            "exchange",
            (F.col("session") - previous_value("session") - 1).alias(
                "missing_sessions"
            ),
        )
        .filter("missing_sessions > 0")
    )
