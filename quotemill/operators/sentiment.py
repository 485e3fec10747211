"""Aggregate sentiment per company and over time from the mentions in the news archive."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.dates import utc_date
from quotemill.functions.display import NEUTRAL_THRESHOLD, sentiment_label
from quotemill.operators.ordering import top_n_per_key
from quotemill.operators.scoring import score_headlines
from quotemill.session import checkpoint

# Number of most recent articles used to compute a company's sentiment.
HEADLINE_LIMIT = 20

MENTION_KEY = ("article_id", "name_key")

_SCORE_SCALE = 10_000


def scaled_score() -> Column:
    """Scale `compound` by 10,000 to an integer, so that sums are exact regardless of order."""
    return F.rint(F.col("compound") * _SCORE_SCALE).cast("bigint")


def sentiment_aggregates() -> list[Column]:
    """Return aggregates for the scored headline count (`headlines`) and the sum of scaled scores (`points`)."""
    return [
        F.count("compound").alias("headlines"),
        F.sum(scaled_score()).alias("points"),
    ]


def mean_score(
    scaled_sum: Column | str = "points", headline_count: Column | str = "headlines"
) -> Column:
    """Compute the unweighted mean score from `sentiment_aggregates`, or 0 if there are no headlines."""
    return (
        F.coalesce(F.try_divide(scaled_sum, headline_count), F.lit(0.0)) / _SCORE_SCALE
    )


def with_sentiment(totals: DataFrame) -> DataFrame:
    """Add the mean `score`, the published `sentiment` (rounded to four decimals) and its `label`.

    `totals` must have the `sentiment_aggregates` columns, which may be null.
    """
    rounded_score = (
        F.rint(F.coalesce(F.try_divide("points", "headlines"), F.lit(0.0)))
        / _SCORE_SCALE
        + 0.0
    )
    sentiment_columns = {
        "score": mean_score(),
        "sentiment": rounded_score,
        "label": sentiment_label(rounded_score),
    }
    return totals.withColumns(sentiment_columns).fillna({"headlines": 0}).drop("points")


def deduplicate_headlines(articles: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per article with a non-empty title, selecting `article_id`, `title` and `extra_columns`."""
    titled_articles = articles.filter(F.col("title") != "")
    return titled_articles.select("article_id", "title", *extra_columns).dropDuplicates(
        ["article_id"]
    )


def newest_first() -> list[Column]:
    """Return the article sort order: newest first, undated last, with ties broken by the lowest ID."""
    return [F.desc_nulls_last("published_at"), F.asc("article_id")]


def get_latest_mentions(mentions: DataFrame, limit: int = HEADLINE_LIMIT) -> DataFrame:
    """Return the latest articles per name, with their rank in `place`. Untitled articles count toward `limit`."""
    return top_n_per_key(mentions, ["name_key"], newest_first(), limit)


def aggregate_headline_totals(mentions: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Score the mentions and compute `sentiment_aggregates` and the latest publication time (`newest_at`) per name."""
    scored = score_headlines(
        mentions.select(*MENTION_KEY, "published_at", "title"), lexicon, MENTION_KEY
    )
    return scored.groupBy("name_key").agg(
        F.max("published_at").alias("newest_at"), *sentiment_aggregates()
    )


def compute_daily_sentiment(
    mentions: DataFrame, lexicon: DataFrame, days: int = 7
) -> DataFrame:
    """Compute the daily and rolling mean scores for each name and UTC date with headlines.

    The rolling mean covers all headlines from the last `days` days.
    """
    dated_mentions = mentions.filter(
        F.col("published_at").isNotNull() & (F.col("title") != "")
    )
    headlines = dated_mentions.select(
        *MENTION_KEY, utc_date(F.col("published_at")).alias("news_date"), "title"
    )
    rolling_window = (
        Window.partitionBy("name_key")
        .orderBy(F.unix_date("news_date"))
        .rangeBetween(1 - days, 0)
    )
    rolling_count = F.sum("headlines").over(rolling_window)
    return (
        score_headlines(headlines, lexicon, MENTION_KEY)
        .groupBy("name_key", "news_date")
        .agg(*sentiment_aggregates())
        .select(
            "name_key",
            "news_date",
            "headlines",
            mean_score().alias("score"),
            rolling_count.alias(f"headlines_{days}d"),
            mean_score(F.sum("points").over(rolling_window), rolling_count).alias(
                f"score_{days}d"
            ),
        )
    )


def compute_asof_totals(
    mentions: DataFrame, lexicon: DataFrame, limit: int = HEADLINE_LIMIT
) -> DataFrame:
    """Compute `aggregate_headline_totals` for each name's latest articles as of the end of each UTC day with news.

    Only a day's latest `limit` articles can contribute on that day or later. Filtering to those first
    caps each name's window partition at `limit` rows per day, regardless of article volume.
    """
    dated_mentions = mentions.filter(F.col("published_at").isNotNull()).withColumn(
        "news_date", utc_date(F.col("published_at"))
    )
    latest_per_day = top_n_per_key(
        dated_mentions, ["name_key", "news_date"], newest_first(), limit
    )
    headlines = latest_per_day.select(
        *MENTION_KEY, "news_date", "published_at", "place", "title"
    )
    asof_window = (
        Window.partitionBy("name_key")
        .orderBy(*newest_first())
        .rowsBetween(Window.currentRow, limit - 1)
    )
    return (
        score_headlines(headlines, lexicon, MENTION_KEY)
        .withColumns(
            {
                "headlines": F.count("compound").over(asof_window),
                "points": F.sum(scaled_score()).over(asof_window),
            }
        )
        .filter("place = 1")
        .select(
            "name_key",
            "news_date",
            F.col("published_at").alias("newest_at"),
            "headlines",
            "points",
        )
    )


def compute_source_sentiment(articles: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Compute the mean `score` per outlet and UTC month, and its deviation (`lean`) from the month's overall mean."""
    required_columns = ["source_name", "published_at"]
    headlines = deduplicate_headlines(
        articles.dropna(subset=required_columns), *required_columns
    )
    month_start = F.trunc(utc_date(F.col("published_at")), "month")
    outlet_totals = checkpoint(
        score_headlines(headlines, lexicon, ["article_id"])
        .groupBy("source_name", month_start.alias("month_start"))
        .agg(
            *sentiment_aggregates(),
            F.count_if(F.col("compound") > NEUTRAL_THRESHOLD).alias("positive"),
            F.count_if(F.col("compound") < -NEUTRAL_THRESHOLD).alias("negative"),
        )
    )
    # Safe to broadcast: there is only one row per month.
    monthly_means = outlet_totals.groupBy("month_start").agg(
        mean_score(F.sum("points"), F.sum("headlines")).alias("usual")
    )
    return outlet_totals.join(F.broadcast(monthly_means), "month_start").select(
        "source_name",
        "month_start",
        "headlines",
        "positive",
        "negative",
        mean_score().alias("score"),
        (mean_score() - F.col("usual")).alias("lean"),
    )
