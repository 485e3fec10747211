"""Streaming jobs that process archive articles."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.dates import utc_date
from quotemill.operators.bursts import (
    COVERAGE_SCHEMA,
    MIN_MENTIONS,
    aggregate_daily_coverage,
    find_bursts,
)
from quotemill.operators.joins import broadcast_if_small
from quotemill.operators.mentions import LANGUAGE, NameIndex, expand_to_tickers
from quotemill.operators.news_prices import join_next_quote, filter_live_quotes
from quotemill.operators.ordering import keep_latest, first_per_key
from quotemill.operators.scoring import score_headlines
from quotemill.operators.sentiment import (
    MENTION_KEY,
    mean_score,
    get_latest_mentions,
    sentiment_aggregates,
)
from quotemill.session import cached, checkpoint
from quotemill.sources.versioned import VersionedTable
from quotemill.streaming.base import UpsertTable, StreamJob
from quotemill.streaming.state import deduplicate_stream


class SentimentBoard(StreamJob):
    """Maintain each company's sentiment score over its latest articles.

    Each `name_key` row stores the per-article scores alongside the aggregates. No other state is needed:
    an evicted article cannot re-enter the latest set, and duplicates are detected against the stored articles.
    """

    sources = ("articles",)

    _SCHEMA = (
        "name_key string, newest_at timestamp, headlines bigint, score double, "
        "articles array<struct<article_id: bigint, published_at: timestamp, compound: double>>"
    )

    def __init__(
        self, spark: SparkSession, folder: str, companies: DataFrame, lexicon: DataFrame
    ):
        super().__init__(spark, folder)
        self._companies = companies
        self._names = NameIndex(companies)
        self._lexicon = lexicon
        self._board = UpsertTable(spark, f"{folder}/board", "name_key", self._SCHEMA)

    def prepare(self, articles: DataFrame) -> DataFrame:
        return articles.filter(F.col("language") == LANGUAGE)

    def save(self, batch: DataFrame, batch_id: int) -> None:
        latest_mentions = get_latest_mentions(self._names.mentions(batch)).select(
            *MENTION_KEY, "published_at", "title"
        )
        with cached(
            score_headlines(latest_mentions, self._lexicon, MENTION_KEY)
        ) as new_scores:
            self._board.publish(self._changed_rows(new_scores), batch_id)

    def read(self) -> DataFrame:
        return expand_to_tickers(self._board.read().drop("articles"), self._companies)

    def _changed_rows(self, new_scores: DataFrame) -> DataFrame:
        stored_scores = self._board.read(new_scores).select(
            "name_key", F.inline("articles")
        )
        all_scores = new_scores.withColumn("arrived", F.lit(True)).unionByName(
            stored_scores.withColumn("arrived", F.lit(False))
        )
        articles = F.collect_list(
            F.struct("article_id", "published_at", "compound")
        ).alias("articles")
        return (
            get_latest_mentions(keep_latest(all_scores, MENTION_KEY, "arrived"))
            .groupBy("name_key")
            .agg(
                F.max("published_at").alias("newest_at"),
                *sentiment_aggregates(),
                articles,
                F.max("arrived").alias("changed"),
            )
            .filter("changed")
            .select(
                "name_key",
                "newest_at",
                "headlines",
                mean_score().alias("score"),
                "articles",
            )
        )


class BurstWatch(StreamJob):
    """Detect bursts of news coverage for each company. A late article may extend a burst or merge two.

    Company names are matched before any shuffle. Each `name_key` row stores all its runs of articles, including
    those below the burst threshold, so a batch recomputes only the runs that overlap or are adjacent to its dates.
    """

    sources = ("articles",)

    _SCHEMA = (
        "name_key string, "
        "bursts array<struct<burst_start: timestamp, burst_end: timestamp, mentions: bigint, outlets: bigint>>"
    )

    def __init__(self, spark: SparkSession, folder: str, companies: DataFrame):
        super().__init__(spark, folder)
        self._companies = companies
        self._names = NameIndex(companies)
        self._coverage = VersionedTable(
            spark, f"{folder}/coverage", COVERAGE_SCHEMA, partition_by=["news_date"]
        )
        self._bursts = UpsertTable(spark, f"{folder}/bursts", "name_key", self._SCHEMA)

    def prepare(self, articles: DataFrame) -> DataFrame:
        candidates = self._names.candidates(_filter_dated_articles(articles))
        return deduplicate_stream(
            candidates.select(*MENTION_KEY, "published_at", "source_name"), MENTION_KEY
        )

    def save(self, batch: DataFrame, batch_id: int) -> None:
        coverage = checkpoint(aggregate_daily_coverage(self._names.confirmed(batch)))
        new_coverage = self._coverage.add(
            coverage.repartitionByRange("news_date", "name_key"), batch_id
        )
        first_day = utc_date(F.col("run.burst_start"))
        last_day = utc_date(F.col("run.burst_end"))
        is_stale = F.exists(
            "days",
            lambda day: day.between(F.date_sub(first_day, 1), F.date_add(last_day, 1)),
        )
        # Both per-name arrays are bounded by the number of calendar days: dates are distinct and runs are over a day apart.
        affected_names = new_coverage.groupBy("name_key").agg(
            F.collect_set("news_date").alias("days")
        )
        stored_runs = (
            self._bursts.read(affected_names)
            .join(affected_names, "name_key")
            .withColumn("run", F.explode("bursts"))
        )
        runs = checkpoint(
            stored_runs.select("name_key", "run", is_stale.alias("is_stale"))
        )

        stale_days = runs.filter("is_stale").select(
            "name_key", F.explode(F.sequence(first_day, last_day))
        )
        affected_days = new_coverage.select("name_key", "news_date").union(stale_days)
        recomputed_runs = find_bursts(
            _read_day_partitions(self._coverage.read(), affected_days), min_mentions=1
        )
        all_runs = recomputed_runs.unionByName(
            runs.filter("not is_stale").select("name_key", "run.*")
        )
        bursts = F.collect_list(
            F.struct("burst_start", "burst_end", "mentions", "outlets")
        ).alias("bursts")
        self._bursts.publish(all_runs.groupBy("name_key").agg(bursts), batch_id)

    def read(self) -> DataFrame:
        runs = expand_to_tickers(self._bursts.read(), self._companies).select(
            "ticker", F.inline("bursts")
        )
        return runs.filter(F.col("mentions") >= MIN_MENTIONS)


class FirstQuotes(StreamJob):
    """Match each article about a company to the first live quote after its publication.

    A stream-stream join would pair every article with every quote of its day, and needs a watermark
    to evict state. Instead, both streams are appended to one event log, partitioned by day. Each batch
    recomputes the as-of join for the affected tickers and days, and writes only the matches involving an
    article or quote from that batch. New data can only improve a match, so reads return the earliest
    quote matched so far, breaking ties by highest `seq`.
    """

    sources = ("articles", "quote_feed")

    _SCHEMA = "article_id bigint, ticker string, published_at timestamp, seq bigint, fetched_at timestamp, close double"

    def __init__(self, spark: SparkSession, folder: str, companies: DataFrame):
        super().__init__(spark, folder)
        self._names = NameIndex(companies)
        self._events = VersionedTable(
            spark, f"{folder}/events", f"{self._SCHEMA}, day date", partition_by=["day"]
        )
        self._answers = VersionedTable(
            spark, f"{folder}/first_quotes", self._SCHEMA, _get_earliest_quotes
        )

    def prepare(self, articles: DataFrame, feed: DataFrame) -> DataFrame:
        return _filter_dated_articles(articles).unionByName(
            filter_live_quotes(feed), allowMissingColumns=True
        )

    def save(self, batch: DataFrame, batch_id: int) -> None:
        events = _select_valid_articles(self._names.ticker_mentions(batch)).unionByName(
            _select_valid_quotes(batch), allowMissingColumns=True
        )
        dated_events = events.withColumn(
            "day", utc_date(F.coalesce("published_at", "fetched_at"))
        )
        new_events = self._events.add(dated_events.hint("rebalance", "day"), batch_id)
        event_log = self._events.read()

        # A quote can match articles published on the same day or the previous day.
        article_days = _expand_day_keys(
            new_events, F.when(F.col("seq").isNotNull(), F.date_sub("day", 1))
        )
        articles = checkpoint(
            _select_valid_articles(
                _read_day_partitions(event_log, article_days)
            ).distinct()
        )
        quote_days = _expand_day_keys(
            articles.withColumn("day", utc_date(F.col("published_at"))),
            F.date_add("day", 1),
        )
        matches = checkpoint(
            join_next_quote(
                articles,
                _select_valid_quotes(_read_day_partitions(event_log, quote_days)),
            )
        )
        new_article_matches, new_quote_matches = (
            matches.join(new_events, ["ticker", key], "left_semi")
            for key in ("article_id", "seq")
        )
        self._answers.add(
            new_article_matches.unionByName(new_quote_matches).distinct(), batch_id
        )

    def read(self) -> DataFrame:
        return self._answers.read()


def _expand_day_keys(df: DataFrame, extra_day: Column) -> DataFrame:
    """Expand each row into (ticker, day) keys for its own `day` and `extra_day`, dropping nulls."""
    return df.select(
        "ticker", F.explode(F.array("day", extra_day)).alias("day")
    ).dropna()


def _read_day_partitions(table: DataFrame, day_keys: DataFrame) -> DataFrame:
    """Return the rows matching the (key, day) pairs in `day_keys`, pruning the other days' partitions."""
    day_keys = checkpoint(day_keys.distinct())
    day_col = day_keys.columns[-1]
    days = [row[0] for row in day_keys.select(day_col).distinct().collect()]
    return table.filter(F.col(day_col).isin(days)).join(
        broadcast_if_small(day_keys), day_keys.columns, "left_semi"
    )


def _filter_dated_articles(articles: DataFrame) -> DataFrame:
    return articles.filter(
        (F.col("language") == LANGUAGE) & F.col("published_at").isNotNull()
    ).drop("landed_at")


def _select_valid_articles(events: DataFrame) -> DataFrame:
    return events.select("ticker", "article_id", "published_at").dropna()


def _select_valid_quotes(events: DataFrame) -> DataFrame:
    return events.select("ticker", "seq", "fetched_at", "close").dropna()


def _get_earliest_quotes(answers: DataFrame) -> DataFrame:
    return first_per_key(
        answers, ["article_id", "ticker"], [F.asc("fetched_at"), F.desc("seq")]
    )
