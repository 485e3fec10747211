"""Queries that analyse the news archive and its relationship to prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.models.word_weights import fit_word_weights, build_headline_samples
from quotemill.operators import co_mentions, news_prices, sentiment
from quotemill.operators.idioms import (
    ENGLISH,
    primary_language,
    score_sentiment_with_idioms,
)
from quotemill.operators.mentions import LANGUAGE, NameIndex, expand_to_tickers
from quotemill.operators.pair_correlation import correlate_pairs
from quotemill.operators.scoring import find_frequent_unscored_words, score_headlines
from quotemill.plans.inputs import (
    load_bars,
    load_companies,
    load_mentions,
    load_returns,
    load_asof_totals,
)
from quotemill.schemas import BAR_KEY
from quotemill.session import checkpoint
from quotemill.sources.tables import read_tables


def news_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match Portuguese articles to the companies they mention, flagging title and content matches."""
    articles, companies = read_tables(spark, data_dir, "articles", "companies")
    matches = NameIndex(companies).ticker_mentions(articles)
    return matches.select(
        "article_id", "ticker", "in_title", "in_content", "published_at"
    )


def latest_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headlines used to score each company: its latest 20 articles, minus any without a title."""
    titled_mentions = sentiment.get_latest_mentions(
        load_mentions(spark, data_dir)
    ).filter(F.col("title") != "")
    headlines = expand_to_tickers(titled_mentions, load_companies(spark, data_dir))
    return headlines.select("ticker", "place", "article_id", "published_at", "title")


def headline_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each headline from -1 to 1 using the lexicon and the five basic rules."""
    articles, lexicon = read_tables(spark, data_dir, "articles", "lexicon")
    return score_headlines(
        sentiment.deduplicate_headlines(articles), lexicon, ["article_id"]
    )


def headline_sentiment_idioms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sentiment scores and proportions for archive and wire headlines, handling idioms, emoticons and emoji.

    English and Portuguese titles are scored with their respective lexicons. A missing language
    defaults to the language of the title's `feed`.
    """
    articles, wire, portuguese_lexicon, english_lexicon, emoji_names = read_tables(
        spark,
        data_dir,
        "articles",
        "english_headlines",
        "lexicon",
        "english_lexicon",
        "emoji_names",
    )

    def prepare_headlines(df: DataFrame, feed: str, default_language: str) -> DataFrame:
        tags = {
            "feed": F.lit(feed),
            "language": primary_language(F.col("language"), default_language),
        }
        return sentiment.deduplicate_headlines(df, "language").withColumns(tags)

    headlines = prepare_headlines(articles, "archive", LANGUAGE).union(
        prepare_headlines(wire, "wire", ENGLISH)
    )
    return score_sentiment_with_idioms(
        headlines,
        {LANGUAGE: portuguese_lexicon, ENGLISH: english_lexicon},
        emoji_names,
        ["feed", "article_id"],
    )


def lexicon_from_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a signed weight for each frequent word in Portuguese headlines from subsequent returns."""
    articles, companies = read_tables(spark, data_dir, "articles", "companies")
    return fit_word_weights(
        build_headline_samples(
            NameIndex(companies).ticker_mentions(articles), load_bars(spark, data_dir)
        )
    )


def archive_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's `mentions` count and the sentiment score and label of its latest 20 articles."""
    companies, lexicon = read_tables(spark, data_dir, "companies", "lexicon")
    mentions = checkpoint(
        load_mentions(spark, data_dir).select(
            *sentiment.MENTION_KEY, "published_at", "title"
        )
    )
    counts = mentions.groupBy("name_key").agg(F.count("*").alias("mentions"))
    totals = counts.join(
        sentiment.aggregate_headline_totals(
            sentiment.get_latest_mentions(mentions), lexicon
        ),
        "name_key",
    )
    scored = sentiment.with_sentiment(
        expand_to_tickers(totals, companies, "left")
    ).fillna({"mentions": 0})
    return scored.select("ticker", "mentions", "headlines", "score", "label")


def daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's mean headline score per UTC day and over a trailing seven-day window."""
    companies, lexicon = read_tables(spark, data_dir, "companies", "lexicon")
    return expand_to_tickers(
        sentiment.compute_daily_sentiment(load_mentions(spark, data_dir), lexicon),
        companies,
    )


def sentiment_at_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point-in-time sentiment for each bar, from the latest 20 headlines before its trade date."""
    bar_keys = load_bars(spark, data_dir).select(*BAR_KEY)
    return news_prices.with_asof_sentiment(bar_keys, load_asof_totals(spark, data_dir))


def sentiment_return_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each company's daily sentiment with the next trading day's return."""
    return news_prices.correlate_sentiment_with_returns(
        daily_sentiment(spark, data_dir), load_bars(spark, data_dir)
    )


def volume_spike_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days with over three times the trailing average volume, with news from that day and the day before."""
    coverage = expand_to_tickers(
        news_prices.count_recent_mentions(load_mentions(spark, data_dir)),
        load_companies(spark, data_dir),
    )
    spikes = news_prices.find_volume_spikes(load_bars(spark, data_dir))
    return spikes.join(coverage, list(BAR_KEY), "left").fillna({"mentions": 0})


def co_mention_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return correlation of ticker pairs co-mentioned in at least three articles."""
    edges = co_mentions.find_co_mentioned_names(load_mentions(spark, data_dir))
    pairs = checkpoint(
        co_mentions.expand_to_ticker_pairs(edges, load_companies(spark, data_dir))
    )
    return correlate_pairs(pairs, load_returns(spark, data_dir))


def co_mention_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each company to its connected component in the co-mention graph."""
    edges = co_mentions.find_co_mentioned_names(load_mentions(spark, data_dir))
    return co_mentions.find_co_mention_groups(edges, load_companies(spark, data_dir))


def source_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each news source's monthly sentiment with the overall mean for that month."""
    articles, lexicon = read_tables(spark, data_dir, "articles", "lexicon")
    return sentiment.compute_source_sentiment(
        articles.filter(F.col("language") == LANGUAGE), lexicon
    )


def approx_unscored_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent out-of-vocabulary words in Portuguese headlines, as candidates for the lexicon."""
    articles, lexicon = read_tables(spark, data_dir, "articles", "lexicon")
    return find_frequent_unscored_words(
        sentiment.deduplicate_headlines(articles.filter(F.col("language") == LANGUAGE)),
        lexicon,
    )
