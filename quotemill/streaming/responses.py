"""Streaming ingestion of raw news responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.dates import utc_hour
from quotemill.schemas import TABLE_SCHEMAS
from quotemill.session import cached
from quotemill.sources.news_json import parse_responses, explode_articles
from quotemill.sources.versioned import VersionedTable
from quotemill.streaming.base import StreamJob


class ResponseIngest(StreamJob):
    """Parse responses into `articles`, route invalid ones to `quarantine`, and aggregate hourly counts of both."""

    sources = ("news_responses",)

    _ARTICLE_SCHEMA = (
        "response_id bigint, pos int, ticker string, fetched_at timestamp, source_name string, title string, "
        "url string, published_at timestamp"
    )
    _QUARANTINE_SCHEMA = f"{TABLE_SCHEMAS['news_responses']}, reason string"
    _COUNTS = ("responses", "rejected", "articles", "titled")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        counts_schema = ", ".join(f"{name} bigint" for name in self._COUNTS)
        self.articles = VersionedTable(
            spark, f"{folder}/articles", self._ARTICLE_SCHEMA
        )
        self.quarantine = VersionedTable(
            spark, f"{folder}/quarantine", self._QUARANTINE_SCHEMA
        )
        self._hours = VersionedTable(
            spark,
            f"{folder}/hours",
            f"hour_start timestamp, {counts_schema}",
            self._add_up,
        )

    def prepare(self, responses: DataFrame) -> DataFrame:
        return parse_responses(responses).withColumn(
            "body", F.when(F.col("reason").isNotNull(), F.col("body"))
        )

    def save(self, batch_df: DataFrame, batch_id: int) -> None:
        titles = F.coalesce("articles.title", F.array())
        counts = batch_df.select(
            utc_hour(F.col("fetched_at")).alias("hour_start"),
            F.lit(1).alias("responses"),
            F.col("reason").isNotNull().cast("int").alias("rejected"),
            F.size(titles).alias("articles"),
            F.size(F.filter(titles, lambda title: title != "")).alias("titled"),
        )
        with cached(batch_df):
            self.articles.add(explode_articles(batch_df), batch_id)
            self.quarantine.add(
                batch_df.filter(F.col("reason").isNotNull()).drop("articles"), batch_id
            )
            self._hours.add(self._add_up(counts), batch_id)

    def read(self) -> DataFrame:
        return self._hours.read()

    def _add_up(self, counts: DataFrame) -> DataFrame:
        return counts.groupBy("hour_start").agg(
            *(F.sum(name).alias(name) for name in self._COUNTS)
        )
