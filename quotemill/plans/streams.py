"""Queries that replay full tables through a streaming job and return its final result."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.plans.inputs import load_companies
from quotemill.session import unique_run_path
from quotemill.sources.tables import read_table, read_tables
from quotemill.streaming.base import replay
from quotemill.streaming.news import BurstWatch, FirstQuotes, SentimentBoard
from quotemill.streaming.quotes import HistoryUpsert, IndicatorBoard, QuoteBoard
from quotemill.streaming.responses import ResponseIngest


def stream_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the quote stream into the price history; `seq` is null for bars absent from the feed."""
    job = HistoryUpsert(
        spark,
        unique_run_path(spark, "history_upsert"),
        read_table(spark, data_dir, "price_history"),
    )
    return replay(job, data_dir)


def stream_latest_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each ticker's latest quote and its change from the previous trading day."""
    return replay(QuoteBoard(spark, unique_run_path(spark, "quote_board")), data_dir)


def stream_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the indicators for each ticker's latest bar as new bars and corrections arrive."""
    return replay(
        IndicatorBoard(spark, unique_run_path(spark, "indicator_board")), data_dir
    )


def stream_news_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each mentioned company's sentiment over its latest 20 headlines as articles arrive."""
    companies, lexicon = read_tables(spark, data_dir, "companies", "lexicon")
    job = SentimentBoard(
        spark, unique_run_path(spark, "sentiment_board"), companies, lexicon
    )
    return replay(job, data_dir)


def stream_news_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of three or more articles per company in the article stream."""
    job = BurstWatch(
        spark, unique_run_path(spark, "burst_watch"), load_companies(spark, data_dir)
    )
    return replay(job, data_dir)


def stream_news_quote_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first live quote within 24 hours after each company mention using a stream-stream join."""
    job = FirstQuotes(
        spark, unique_run_path(spark, "first_quotes"), load_companies(spark, data_dir)
    )
    return replay(job, data_dir)


def stream_response_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse incoming responses, quarantine failures and count both per UTC hour."""
    return replay(
        ResponseIngest(spark, unique_run_path(spark, "response_ingest")), data_dir
    )
