"""Derive sentiment, fetch health, deduplicated article links and reach from news search responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.dates import utc_date
from quotemill.operators.ordering import first_per_key
from quotemill.operators.scoring import score_headlines
from quotemill.operators.sentiment import (
    HEADLINE_LIMIT,
    sentiment_aggregates,
    with_sentiment,
)
from quotemill.sources.news_json import parse_responses, explode_articles

LINK_SCHEMA = (
    "ticker string, url string, title string, source_name string, published_at timestamp, "
    "first_seen timestamp, last_seen timestamp, response_id bigint, pos int"
)


def compute_response_sentiment(
    companies: DataFrame, responses: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Compute each company's sentiment from the first headlines of its latest response, with the fetch `outcome`.

    A failed or empty response scores 0, with no fallback to an older one. Only the latest bodies are parsed.
    """
    latest_responses = parse_responses(
        first_per_key(
            responses, ["ticker"], [F.desc("fetched_at"), F.desc("response_id")]
        )
    )
    fetches = latest_responses.select(
        "ticker",
        "response_id",
        _fetch_outcome().alias("outcome"),
        _first_titles().alias("titles"),
    )
    headlines = fetches.select(
        "ticker",
        "response_id",
        "outcome",
        F.posexplode_outer("titles").alias("place", "title"),
    )
    scored = score_headlines(headlines, lexicon, ["ticker", "place"])
    totals = scored.groupBy("ticker", "response_id", "outcome").agg(
        *sentiment_aggregates()
    )
    company_totals = companies.select("ticker").join(totals, "ticker", "left")
    return with_sentiment(company_totals).fillna({"outcome": "never_fetched"})


def find_failed_fetches(sentiment: DataFrame) -> DataFrame:
    """Return the companies that `compute_response_sentiment` scored 0 due to missing news, with the `reason`."""
    return sentiment.filter(F.col("outcome") != "ok").select(
        "ticker", F.col("outcome").alias("reason")
    )


def summarize_fetch_health(companies: DataFrame, responses: DataFrame) -> DataFrame:
    """Summarize each company's response and failure counts, last successful fetch time and latest outcome."""
    fetch_stats = (
        parse_responses(responses)
        .withColumn("outcome", _fetch_outcome())
        .groupBy("ticker")
        .agg(
            F.count("*").alias("responses"),
            F.count("reason").alias("unusable"),
            F.max(F.when(F.col("reason").isNull(), F.col("fetched_at"))).alias(
                "last_usable_at"
            ),
            F.max_by("outcome", F.struct("fetched_at", "response_id")).alias("outcome"),
        )
    )
    company_stats = companies.select("ticker").join(fetch_stats, "ticker", "left")
    return company_stats.fillna(
        {"responses": 0, "unusable": 0, "outcome": "never_fetched"}
    )


def extract_links(responses: DataFrame) -> DataFrame:
    """Extract one row per company and article URL from the responses, deduplicated by `merge_links`."""
    articles = explode_articles(parse_responses(responses)).filter(F.col("url") != "")
    return merge_links(
        articles.withColumns(
            {"first_seen": F.col("fetched_at"), "last_seen": F.col("fetched_at")}
        )
    )


def merge_links(links: DataFrame) -> DataFrame:
    """Deduplicate links by company and URL, keeping the latest record and the first and last seen times.

    The merge is associative and idempotent, so results can be merged again in any grouping or repeatedly.
    """
    recency = F.struct("last_seen", "response_id", -F.col("pos"))
    record = F.struct(
        "title", "source_name", "published_at", "last_seen", "response_id", "pos"
    )
    merged = links.groupBy("ticker", "url").agg(
        F.min("first_seen").alias("first_seen"),
        F.max_by(record, recency).alias("newest"),
    )
    return merged.select("ticker", "url", "first_seen", "newest.*")


def estimate_reach(responses: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimate distinct URL, outlet and company counts per UTC fetch date and overall, with about 1% error.

    The overall row merges the daily HyperLogLog sketches, so response bodies are parsed only once.
    """
    metric_columns = {"urls": "url", "outlets": "source_name", "tickers": "ticker"}

    def build_sketch(column: str) -> Column:
        # HLL sketches ignore empty strings, so hash the values first to count them.
        return F.hll_sketch_agg(
            F.when(F.col(column).isNotNull(), F.xxhash64(column)), lg_config_k
        )

    return (
        explode_articles(parse_responses(responses))
        .groupBy(utc_date(F.col("fetched_at")).cast("string").alias("period"))
        .agg(
            F.count("*").alias("sightings"),
            *(
                build_sketch(column).alias(name)
                for name, column in metric_columns.items()
            ),
        )
        .rollup("period")
        .agg(
            F.sum("sightings").alias("sightings"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in metric_columns
            ),
        )
        .fillna({"period": "all"})
    )


def _first_titles() -> Column:
    return F.slice("articles.title", 1, HEADLINE_LIMIT)


def _fetch_outcome() -> Column:
    """Return a parsed response's failure reason if it has one, otherwise "ok", "no_titles" or "no_articles"."""
    content_status = (
        F.when(F.exists(_first_titles(), lambda title: title != ""), "ok")
        .when(F.size("articles") > 0, "no_titles")
        .otherwise("no_articles")
    )
    return F.coalesce("reason", content_status)
