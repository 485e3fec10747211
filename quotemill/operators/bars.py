"""Normalise stored and provider rows to one bar per ticker and trading day, and derive views of those bars."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.dates import local_date
from quotemill.functions.numbers import finite, round_scaled
from quotemill.functions.rolling import previous_value
from quotemill.operators.ordering import keep_latest, first_per_key, top_n_per_key
from quotemill.schemas import BAR_COLUMNS, BAR_KEY, VALUE_COLUMNS, PRICE_COLUMNS


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values in the floating-point bar columns with null."""
    return df.withColumns(
        {name: finite(F.col(name)) for name in VALUE_COLUMNS if name != "volume"}
    )


def deduplicate_stored_bars(price_history: DataFrame) -> DataFrame:
    """Keep the most recently written row for each ticker and trade date."""
    return keep_latest(nullify_non_finite(price_history), BAR_KEY, "row_id").select(
        *BAR_COLUMNS
    )


def with_trade_date(feed: DataFrame) -> DataFrame:
    """Add `trade_date` in the exchange's time zone, which often differs from the UTC date; null if `bar_ts` is null."""
    return feed.withColumn(
        "trade_date", local_date(F.col("bar_ts"), F.col("exchange_tz"))
    )


def quotes_to_bars(feed: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert provider rows that have a timestamp to bars, keeping the arrival sequence `seq` and `extra_columns`."""
    dated = with_trade_date(feed.filter(F.col("bar_ts").isNotNull()))
    return nullify_non_finite(dated).select(*BAR_COLUMNS, "seq", *extra_columns)


def deduplicate_feed_bars(feed: DataFrame) -> DataFrame:
    """Return the latest provider bar for each ticker and trade date, including its `seq`."""
    return keep_latest(quotes_to_bars(feed), BAR_KEY, "seq")


def get_last_dates(bars: DataFrame) -> DataFrame:
    """Return each ticker's latest trade date as `last_date`."""
    return bars.groupBy("ticker").agg(F.max("trade_date").alias("last_date"))


def get_latest_bars(bars: DataFrame, count: int) -> DataFrame:
    """Return each ticker's latest `count` bars, counted in rows rather than calendar days."""
    return top_n_per_key(bars, ["ticker"], [F.desc("trade_date")], count).drop("place")


def round_prices(bars: DataFrame) -> DataFrame:
    """Round the OHLC prices to cents, the published precision."""
    return bars.withColumns({name: round_scaled(F.col(name)) for name in PRICE_COLUMNS})


def get_latest_quotes(bars: DataFrame, arrival: str | None = None) -> DataFrame:
    """Return each ticker's latest bar in the published format. The optional `arrival` column breaks same-day ties."""
    latest_first = [F.desc(name) for name in ("trade_date", arrival) if name]
    latest_bars = round_prices(
        nullify_non_finite(first_per_key(bars, ["ticker"], latest_first))
    )
    return latest_bars.select(
        "ticker", F.col("trade_date").alias("quote_date"), *PRICE_COLUMNS, "volume"
    )


def with_returns(bars: DataFrame) -> DataFrame:
    """Add the split-adjusted `day_return` relative to the previous bar; null unless both closes are positive."""
    close = F.col("close")
    prev_close = previous_value("close")
    return bars.withColumn(
        "day_return",
        F.when((close > 0) & (prev_close > 0), close * _split_ratio() / prev_close - 1),
    )


def compute_daily_returns(bars: DataFrame) -> DataFrame:
    """Compute `day_return` per ticker and trade date, dropping null returns."""
    return (
        with_returns(bars)
        .filter(F.col("day_return").isNotNull())
        .select(*BAR_KEY, "day_return")
    )


def adjust_history(bars: DataFrame) -> DataFrame:
    """Back-adjust each bar for later splits and dividends so that historical and current prices are comparable."""
    prev_close = previous_value("close")
    ratio = F.when(
        prev_close > 0,
        1 - F.try_divide(F.col("dividends") * _split_ratio(), prev_close),
    )
    dividend_factor = F.when((ratio > 0) & (ratio < 1), ratio).otherwise(1.0)
    latest_first = Window.partitionBy("ticker").orderBy(F.desc("trade_date"))

    def compound_later_factors(factor: Column) -> Column:
        return F.coalesce(
            F.product(factor).over(
                latest_first.rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(1.0),
        )

    factors = {
        "price_factor": compound_later_factors(F.col("step")),
        "share_factor": compound_later_factors(_split_ratio()),
    }
    return (
        bars.withColumn("step", dividend_factor / _split_ratio())
        .withColumns(factors)
        .select(
            *BAR_KEY,
            "price_factor",
            *(
                (F.col(name) * F.col("price_factor")).alias(f"adj_{name}")
                for name in PRICE_COLUMNS
            ),
            (F.col("volume") * F.col("share_factor")).alias("adj_volume"),
        )
    )


def resample_bars(
    bars: DataFrame, periods: tuple[str, ...] = ("week", "month")
) -> DataFrame:
    """Aggregate to one bar per ticker and calendar period, ignoring nulls. Weeks start on Monday."""
    period_starts = F.create_map(
        *(
            expr
            for period in periods
            for expr in (F.lit(period), F.trunc("trade_date", period))
        )
    )

    def date_if_not_null(name: str) -> Column:
        return F.when(F.col(name).isNotNull(), F.col("trade_date"))

    return (
        bars.select("*", F.explode(period_starts).alias("period", "period_start"))
        .groupBy("ticker", "period", "period_start")
        .agg(
            F.count("*").alias("bars"),
            F.min_by("open", date_if_not_null("open")).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", date_if_not_null("close")).alias("close"),
            F.try_sum("volume").alias("volume"),
        )
    )


def _split_ratio() -> Column:
    """Return the split ratio (new shares per old share) taking effect on this bar, or 1 if there is no split."""
    return F.when(F.col("stock_splits") > 0, F.col("stock_splits")).otherwise(1.0)
