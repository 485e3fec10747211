"""Parse raw responses from the news search API."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.dates import parse_instant
from quotemill.functions.strict_json import parse_json_object

BODY_SCHEMA = "articles array<struct<source: struct<name: string>, title: string, url: string, publishedAt: string>>"


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add each response's parsed `articles`, or its failure `reason` (timeout, http_error or bad_body)."""
    status = F.col("http_status")
    parsed = F.col("parsed")
    reason = (
        F.when(status.isNull(), "timeout")
        .when(status >= 400, "http_error")
        .when(parsed.isNull(), "bad_body")
    )
    parsed_responses = responses.withColumn(
        "parsed", F.when(status < 400, parse_json_object(F.col("body"), BODY_SCHEMA))
    )
    return parsed_responses.withColumns(
        {"reason": reason, "articles": parsed["articles"]}
    ).drop("parsed")


def explode_articles(parsed_responses: DataFrame) -> DataFrame:
    """Explode valid `parse_responses` rows into one row per article, with its 1-based position in `pos`."""
    # A non-outer explode makes Spark infer a non-empty filter, which would parse every body twice.
    exploded_articles = F.posexplode_outer("articles").alias("index", "article")
    return (
        parsed_responses.select(
            "response_id", "ticker", "fetched_at", exploded_articles
        )
        .filter(F.col("index").isNotNull())
        .select(
            "response_id",
            (F.col("index") + 1).alias("pos"),
            "ticker",
            "fetched_at",
            F.col("article.source.name").alias("source_name"),
            "article.title",
            "article.url",
            parse_instant(F.col("article.publishedAt")).alias("published_at"),
        )
    )
