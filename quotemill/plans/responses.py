"""Queries over raw news search API responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.jobs.daily import score_news
from quotemill.jobs.loads import ArticleStore
from quotemill.operators.responses import estimate_reach, summarize_fetch_health
from quotemill.session import checkpoint, unique_run_path
from quotemill.sources.news_json import parse_responses, explode_articles
from quotemill.sources.reports import report_skipped_rows
from quotemill.sources.tables import read_table, read_tables


def news_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse responses into one typed row per article, keeping its position, and report unusable responses."""
    parsed = checkpoint(
        parse_responses(read_table(spark, data_dir, "news_responses")).drop("body")
    )
    report_skipped_rows(
        parsed.select("response_id", "ticker", "reason"), "unusable_responses"
    )
    return explode_articles(parsed).drop("fetched_at")


def news_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's sentiment score and label from the first 20 articles in its latest response."""
    sentiment = score_news(
        *read_tables(spark, data_dir, "companies", "news_responses", "lexicon")
    )
    return sentiment.select("ticker", "response_id", "headlines", "score", "label")


def news_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fetch outcomes per company to distinguish neutral news from failures; both are published as 0."""
    return summarize_fetch_health(
        *read_tables(spark, data_dir, "companies", "news_responses")
    )


def news_store_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all responses into an article store in two batches, split by arrival order."""
    responses = read_table(spark, data_dir, "news_responses")
    median_response_id = responses.agg(F.percentile_approx("response_id", 0.5)).first()[
        0
    ]
    store = ArticleStore(spark, unique_run_path(spark, "article_store"))
    store.upsert(responses.filter(F.col("response_id") <= median_response_id))
    store.upsert(responses.filter(F.col("response_id") > median_response_id))
    return store.read()


def approx_news_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of URLs, outlets and companies across overlapping fetches."""
    return estimate_reach(read_table(spark, data_dir, "news_responses"))
