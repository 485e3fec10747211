"""Point-in-time joins of news and prices, without look-ahead bias."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.dates import MICROS_PER_DAY, micros_between, utc_date, utc_hour
from quotemill.functions.numbers import safe_corr, finite
from quotemill.functions.rolling import ticker_window
from quotemill.operators.bars import with_returns
from quotemill.operators.joins import asof_join
from quotemill.operators.ordering import keep_latest
from quotemill.operators.sentiment import with_sentiment
from quotemill.schemas import BAR_KEY


def with_asof_sentiment(bars: DataFrame, asof_totals: DataFrame) -> DataFrame:
    """Add `newest_at`, `headlines` and `score` as of the start of each bar's UTC day."""
    lagged_totals = asof_totals.withColumn(
        "trade_date", F.date_add("news_date", 1)
    ).drop("news_date")
    joined = with_sentiment(asof_join(bars, lagged_totals, "trade_date"))
    return joined.select(*bars.columns, "newest_at", "headlines", "score")


def with_next_return(news: DataFrame, bars: DataFrame, max_days: int = 7) -> DataFrame:
    """Add the next bar's `day_return`, keeping only rows where that bar is within `max_days` and has a return.

    `news` has one row per `ticker` and `news_date`.
    """
    returns = with_returns(bars).select(
        *BAR_KEY, "day_return", F.col("trade_date").alias("day")
    )
    return (
        asof_join(
            news.withColumn("day", F.date_add("news_date", 1)),
            returns,
            "day",
            forward=True,
        )
        .filter(
            F.col("day_return").isNotNull()
            & (F.datediff("trade_date", "news_date") <= max_days)
        )
        .select(*news.columns, "day_return")
    )


def correlate_sentiment_with_returns(
    daily_scores: DataFrame, bars: DataFrame, max_days: int = 7, min_pairs: int = 3
) -> DataFrame:
    """Correlate each ticker's daily `score` with the return of its next bar within `max_days`."""
    return (
        with_next_return(
            daily_scores.select("ticker", "news_date", "score"), bars, max_days
        )
        .groupBy("ticker")
        .agg(
            F.count("*").alias("pairs"),
            F.avg("score").alias("mean_score"),
            F.avg("day_return").alias("mean_return"),
            F.when(F.count("*") >= min_pairs, safe_corr("score", "day_return")).alias(
                "correlation"
            ),
        )
    )


def find_volume_spikes(bars: DataFrame, period: int = 20, factor: int = 3) -> DataFrame:
    """Find bars whose volume exceeds `factor` times the mean of the previous `period` bars, using exact arithmetic."""
    lookback_window = ticker_window().rowsBetween(-period, -1)
    volume = F.col("volume")
    baseline_total = F.col("usual_total")
    # Sum the high and low 32 bits separately to avoid overflow without slow decimal arithmetic in the window.
    halves = (F.shiftright(volume, 32), F.pmod(volume, 2**32))
    high_sum, low_sum = (
        F.sum(half).over(lookback_window).cast("decimal(19, 0)") for half in halves
    )
    return (
        bars.withColumn(
            "usual_total",
            F.when(
                F.count(volume).over(lookback_window) == period,
                high_sum * 2**32 + low_sum,
            ),
        )
        .filter(
            (baseline_total > 0)
            & (volume.cast("decimal(19, 0)") * period > baseline_total * factor)
        )
        .select(
            *BAR_KEY,
            volume,
            (volume / (baseline_total.cast("double") / period)).alias("volume_ratio")
        )
    )


def count_recent_mentions(mentions: DataFrame) -> DataFrame:
    """Count `mentions` per name and `trade_date` over that UTC day and the day before, with the latest `article_id`."""
    published_date = utc_date(F.col("published_at"))
    latest_article_id = F.max_by(
        "article_id", F.struct("published_at", F.bitwise_not("article_id"))
    )
    return (
        mentions.filter(F.col("published_at").isNotNull())
        .withColumn(
            "trade_date",
            F.explode(F.array(published_date, F.date_add(published_date, 1))),
        )
        .groupBy("name_key", "trade_date")
        .agg(F.count("*").alias("mentions"), latest_article_id.alias("article_id"))
    )


def filter_live_quotes(feed: DataFrame) -> DataFrame:
    """Keep provider rows with a finite close fetched within a day after their bar, which excludes backfills."""
    is_fresh = micros_between(F.col("bar_ts"), F.col("fetched_at")).between(
        0, MICROS_PER_DAY
    )
    return feed.filter(is_fresh & finite(F.col("close")).isNotNull()).select(
        "ticker", "seq", "fetched_at", "close"
    )


def join_next_quote(stories: DataFrame, quotes: DataFrame) -> DataFrame:
    """Join each story to its ticker's first quote fetched within a day after `published_at`.

    Ties are broken by highest `seq`. Stories and quotes are unioned and sorted per ticker and hour, which
    avoids a range join and distributes hot tickers across tasks. Each hour also receives the earliest quote
    from later hours, so matches can cross hour boundaries.
    """
    quote = F.struct("fetched_at", "seq", "close").alias("quote")
    events = (
        keep_latest(quotes, ["ticker", "fetched_at"], "seq")
        .select("ticker", F.col("fetched_at").alias("at"), quote)
        .unionByName(
            stories.selectExpr("ticker", "published_at as at", "article_id"),
            allowMissingColumns=True,
        )
        .withColumn("hour", utc_hour(F.col("at")))
    )
    later_hours_window = (
        Window.partitionBy("ticker")
        .orderBy(F.desc("hour"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    boundary_quotes = (
        events.groupBy("ticker", "hour")
        .agg(F.min("quote").alias("quote"), F.count("article_id").alias("stories"))
        .withColumn("quote", F.min("quote").over(later_hours_window))
        .filter("stories > 0 and quote is not null")
        .select("ticker", "hour", F.col("quote.fetched_at").alias("at"), "quote")
    )
    forward_window = (
        Window.partitionBy("ticker", "hour")
        .orderBy(F.desc("at"), F.isnull("quote"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        events.unionByName(boundary_quotes, allowMissingColumns=True)
        .withColumn("first", F.min("quote").over(forward_window))
        .filter(
            F.isnull("quote")
            & (micros_between(F.col("at"), F.col("first.fetched_at")) <= MICROS_PER_DAY)
        )
        .selectExpr(
            "article_id",
            "ticker",
            "at as published_at",
            "first.seq",
            "first.fetched_at",
            "first.close",
        )
    )
