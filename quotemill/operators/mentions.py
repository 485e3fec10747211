"""Company mention detection in archived articles.

Mentions are keyed by `name_key`, the lowercase name, rather than by ticker. Share classes with the same
name are therefore matched, ranked and scored once, and only the results are expanded to their tickers.
"""

from collections.abc import Callable

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.operators.joins import skew_join, salted_join
from quotemill.operators.name_filter import build_name_filter

LANGUAGE = "pt"

# Maximum size of a company list to broadcast, equivalent to about 100,000 companies.
MAX_BROADCAST_CHARACTERS = 3_000_000

_SEARCHED_FIELDS = ("title", "content")


def get_name_keys(companies: DataFrame) -> DataFrame:
    """Return each `ticker` with its `name_key`, which is null for a blank name."""
    has_name = F.col("name").rlike(r"\P{IsWhite_Space}")
    return companies.select(
        "ticker", F.when(has_name, F.lower("name")).alias("name_key")
    )


def expand_to_tickers(
    name_results: DataFrame, companies: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join per-name results to every ticker with that name, salting hot names. A left join keeps all companies."""
    return skew_join(
        get_name_keys(companies), name_results, ["name_key"], "ticker", how
    ).drop("name_key")


class NameIndex:
    """A reusable index of listed company names for searching articles.

    Names are matched as literal substrings after lowercasing. Matching runs map-side, so article content is
    never shuffled. A list within the broadcast limit is broadcast as an Aho-Corasick automaton. A larger one
    is broadcast as a Bloom filter of bounded size, and its few false positives are removed with a join.
    """

    def __init__(
        self,
        companies: DataFrame,
        max_broadcast_characters: int = MAX_BROADCAST_CHARACTERS,
    ):
        self._tickers = get_name_keys(companies).dropna()
        total_characters = (
            self._tickers.agg(F.sum(F.length(F.concat("ticker", "name_key")))).first()[
                0
            ]
            or 0
        )
        self._is_small = total_characters <= max_broadcast_characters
        names = self._tickers.select("name_key")
        self._search = (
            _build_aho_corasick_matcher(names)
            if self._is_small
            else _build_bloom_matcher(names)
        )

    def candidates(self, articles: DataFrame, language: str = LANGUAGE) -> DataFrame:
        """Return candidate mentions, which may include duplicates and false positives. Supports streaming input."""
        name_key = F.col("name_key")
        return (
            articles.filter(F.col("language") == language)
            .withColumns(
                {
                    f"{field}_names": self._search(F.lower(field))
                    for field in _SEARCHED_FIELDS
                }
            )
            .withColumn(
                "name_key", F.explode(F.array_union("title_names", "content_names"))
            )
            .select(
                "article_id",
                name_key,
                F.array_contains("title_names", name_key).alias("in_title"),
                F.array_contains("content_names", name_key).alias("in_content"),
                "published_at",
                "source_name",
                "title",
            )
        )

    def confirmed(self, candidates: DataFrame) -> DataFrame:
        """Remove false positives, keeping the `candidates` whose `name_key` is in the company list."""
        if self._is_small:
            return candidates
        names = self._tickers.select("name_key").distinct()
        return salted_join(candidates, names, ["name_key"], "article_id").select(
            candidates.columns
        )

    def mentions(self, articles: DataFrame, language: str = LANGUAGE) -> DataFrame:
        """Return one row per article in `language` and `name_key` found in its title or content."""
        return self.confirmed(
            self.candidates(articles, language).dropDuplicates(
                ["article_id", "name_key"]
            )
        )

    def ticker_mentions(
        self, articles: DataFrame, language: str = LANGUAGE
    ) -> DataFrame:
        """Return one row per article and mentioned ticker. Mentions may be heavily skewed towards one name."""
        candidates = self.candidates(articles, language).dropDuplicates(
            ["article_id", "name_key"]
        )
        if self._is_small:
            return candidates.join(F.broadcast(self._tickers), "name_key").drop(
                "name_key"
            )
        return salted_join(candidates, self._tickers, ["name_key"], "article_id").drop(
            "name_key"
        )


def _build_aho_corasick_matcher(names: DataFrame) -> Callable[[Column], Column]:
    """Build a UDF that finds all names in a single pass over each text (Aho and Corasick, 1975)."""
    automaton = ahocorasick.Automaton()
    for name in names.toArrow()["name_key"].to_pylist():
        automaton.add_word(name, name)
    automaton.make_automaton()
    broadcast_automaton = names.sparkSession.sparkContext.broadcast(automaton)

    def search(text: str | None) -> list[str]:
        return (
            sorted({name for _, name in broadcast_automaton.value.iter(text)})
            if text and broadcast_automaton.value
            else []
        )

    @F.arrow_udf("array<string>")
    def find_names(texts: pa.Array) -> pa.Array:
        return pa.array(
            [search(text) for text in texts.to_pylist()], pa.list_(pa.string())
        )

    return find_names


def _build_bloom_matcher(names: DataFrame) -> Callable[[Column], Column]:
    broadcast_filter = names.sparkSession.sparkContext.broadcast(
        build_name_filter(names)
    )

    @F.arrow_udf("array<string>")
    def find_candidates(texts: pa.Array) -> pa.Array:
        encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
        return pa.array(
            broadcast_filter.value.candidates(encoded), pa.list_(pa.string())
        )

    return find_candidates
