"""Build daily summary records and query the archive of previous records."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.display import sentiment_label
from quotemill.operators.joins import asof_join
from quotemill.operators.ordering import keep_latest, first_per_key
from quotemill.schemas import RECORD_FIELDS

# Sort order for listing and publishing archived records.
ARCHIVE_ORDER = ["file_id", "pos"]

# Maps each horizon to (forecast column, calendar days until the bar it is evaluated against).
_HORIZONS = {"day": ("next_day", 1), "week": ("next_week", 7)}


def build_summary(
    companies: DataFrame,
    quotes: DataFrame,
    sentiment: DataFrame,
    forecasts: DataFrame,
    run_time: datetime,
) -> DataFrame:
    """Build one record per company that has both a quote and a forecast. Missing sentiment defaults to 0."""
    return (
        companies.join(forecasts.select("ticker", "next_day", "next_week"), "ticker")
        .join(quotes, "ticker")
        .join(sentiment.select("ticker", "sentiment"), "ticker", "left")
        .fillna({"sentiment": 0.0})
        .withColumn(
            "analyzed_at", F.lit(f"{run_time:%Y-%m-%d %H:%M:%S}").cast("timestamp_ntz")
        )
        .select("ticker", "ord", *RECORD_FIELDS)
    )


def get_latest_records(
    records: DataFrame, keys: tuple[str, ...] = ("ticker",)
) -> DataFrame:
    """Return the latest archived record per key by `analyzed_at`, breaking ties by highest `file_id`."""
    return first_per_key(
        records, keys, [F.desc_nulls_last("analyzed_at"), F.desc("file_id")]
    )


def mark_current(records: DataFrame) -> DataFrame:
    """Add an `is_current` flag. Joining on the full record key avoids skew from frequently analysed tickers."""
    current = get_latest_records(records).select(
        "file_id", "ticker", F.lit(True).alias("is_current")
    )
    return records.join(current, ["file_id", "ticker"], "left").fillna(
        {"is_current": False}
    )


def find_label_changes(records: DataFrame) -> DataFrame:
    """Return the runs whose sentiment label differs from the ticker's previous run.

    The number of runs per ticker is unbounded, so the window is also partitioned by month. Each
    partition is seeded with the last preceding run, taken from a window over one row per month.
    """
    complete_records = records.select(
        "ticker", "analyzed_at", "sentiment", "file_id"
    ).dropna()
    runs = keep_latest(complete_records, ["ticker", "analyzed_at"], "file_id").select(
        "ticker",
        F.trunc(F.col("analyzed_at").cast("date"), "month").alias("month"),
        F.struct(
            "analyzed_at",
            sentiment_label(F.col("sentiment")).alias("label"),
            "sentiment",
        ).alias("run"),
    )
    last_run_before_month = F.lag(F.max("run")).over(
        Window.partitionBy("ticker").orderBy("month")
    )
    seed_runs = runs.groupBy("ticker", "month").agg(last_run_before_month.alias("run"))
    return (
        runs.unionByName(seed_runs)
        .withColumn(
            "before",
            F.lag("run").over(
                Window.partitionBy("ticker", "month").orderBy("run.analyzed_at")
            ),
        )
        .filter(F.col("run.label") != F.col("before.label"))
        .select(
            "ticker",
            "run.*",
            F.col("before.analyzed_at").alias("previous_at"),
            F.col("before.label").alias("previous_label"),
            F.col("before.sentiment").alias("previous_sentiment"),
        )
    )


def evaluate_published_forecasts(records: DataFrame, bars: DataFrame) -> DataFrame:
    """Evaluate published forecasts against actual closes and a no-change baseline, per ticker and horizon."""
    horizons = [
        F.struct(
            F.lit(name), F.col(column).alias("forecast"), F.date_add("quote_date", days)
        )
        for name, (column, days) in _HORIZONS.items()
    ]
    published = get_latest_records(
        records.filter(F.col("quote_date").isNotNull()), ("ticker", "quote_date")
    )
    forecasts = published.select(
        "ticker",
        "close",
        F.inline(F.array(*horizons)).alias("horizon", "forecast", "due"),
    )
    closes = bars.select(
        "ticker", F.col("trade_date").alias("due"), F.col("close").alias("actual")
    )
    forecast = F.col("forecast")
    actual = F.col("actual")
    close = F.col("close")
    return (
        asof_join(forecasts, closes, "due", forward=True)
        .dropna()
        .groupBy("ticker", "horizon")
        .agg(
            F.count("*").alias("cases"),
            F.avg(F.abs(forecast - actual)).alias("mae"),
            F.avg(forecast - actual).alias("bias"),
            F.avg(F.abs(close - actual)).alias("naive_mae"),
            F.avg(
                (F.signum(forecast - close) == F.signum(actual - close)).cast("int")
            ).alias("hit_rate"),
        )
    )
