"""Sessionise news coverage into bursts: runs of a company's articles with gaps of at most 24 hours."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.dates import MICROS_PER_DAY, micros_between, utc_date

MIN_MENTIONS = 3

COVERAGE_SCHEMA = "name_key string, news_date date, source_name string, first_at timestamp, last_at timestamp, mentions bigint"


def aggregate_daily_coverage(mentions: DataFrame) -> DataFrame:
    """Count timestamped mentions per name, UTC date and outlet, with their first and last publication times."""
    return (
        mentions.filter(F.col("published_at").isNotNull())
        .groupBy(
            "name_key",
            utc_date(F.col("published_at")).alias("news_date"),
            "source_name",
        )
        .agg(
            F.min("published_at").alias("first_at"),
            F.max("published_at").alias("last_at"),
            F.count("*").alias("mentions"),
        )
    )


def find_bursts(coverage: DataFrame, min_mentions: int = MIN_MENTIONS) -> DataFrame:
    """Find bursts in `aggregate_daily_coverage` rows, which may come from multiple loads.

    A gap within a day cannot exceed 24 hours, so bursts consist of whole days. Each window partition
    therefore holds one row per day rather than one per article.
    """
    name_window = Window.partitionBy("name_key").orderBy("news_date")
    is_after_gap = (
        micros_between(F.lag("last_at").over(name_window), F.col("first_at"))
        > MICROS_PER_DAY
    )
    burst_ids = (
        coverage.groupBy("name_key", "news_date")
        .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
        .withColumn("after_pause", is_after_gap)
        .select(
            "name_key",
            "news_date",
            F.count_if("after_pause").over(name_window).alias("burst"),
        )
    )
    return (
        coverage.join(burst_ids, ["name_key", "news_date"])
        .groupBy("name_key", "burst")
        .agg(
            F.min("first_at").alias("burst_start"),
            F.max("last_at").alias("burst_end"),
            F.sum("mentions").alias("mentions"),
            F.count_distinct("source_name").alias("outlets"),
        )
        .filter(F.col("mentions") >= min_mentions)
        .drop("burst")
    )
