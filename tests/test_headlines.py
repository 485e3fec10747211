"""Tests for company name matching and headline sentiment scoring. All headlines and companies are fictional."""

import math
import random

import pytest
from pyspark.sql import functions as F

from quotemill.operators.idioms import score_sentiment_with_idioms
from quotemill.operators.mentions import NameIndex
from quotemill.operators.name_filter import build_name_filter
from quotemill.operators.scoring import score_headlines
from quotemill.operators.sentiment import with_sentiment
from quotemill.plans.archive import headline_sentiment, headline_sentiment_idioms
from quotemill.sources.tables import read_tables
from tests.helpers import (
    assert_tables_equal,
    collect_column,
    get_data_dir,
    make_df,
    collect_tuples,
)

LEXICON = [
    ("up", "valence", 2.0),
    ("down", "valence", -2.0),
    ("very", "degree", 0.293),
    ("not", "negation", 0.0),
    ("but", "contrast", 0.0),
]

# Maps each title to its expected total valence, including emphasis.
BASIC_RULES = {
    "up": 2,
    "flat!!": 0,
    "  ": 0,
    "not up": 2 * -0.74,
    "not not, a up": 2 * 0.74**2,
    "not a b c up": 2,
    "not - - - up": 2 * -0.74,
    "very very very down": -2 - 0.293 * (1 + 0.95 + 0.9),
    "UP today": 2.733,
    "UP TODAY": 2,
    "UP 40": 2.733,
    "up but down but down": 1 - 3 - 3,
    "up down!!!": 0,
    "(down)!!!!!??": -2 - 4 * 0.292 - 2 * 0.18,
    "up?": 2,
    "up????": 2.96,
    "“up”\N{NO-BREAK SPACE}up": 2,
}

ENGLISH_LEXICON = [
    *LEXICON,
    *(
        (token, "valence", 2.0)
        for token in ("good", "kind", "growth", "profit", "red hot", "rock solid")
    ),
    *(
        (token, "valence", -1.0)
        for token in ("no", "doubt", "risk", "death", ":-(", "d:")
    ),
    *(
        (token, "valence", -2.0)
        for token in ("in the red", "kiss of death", "hit rock")
    ),
    ("red hot streak", "valence", 3.0),
    ("kind of", "degree", -0.293),
    ("least", "negation", 0.0),
    ("far from", "negation", 0.0),
    ("never so", "emphasis", 1.25),
    ("at least", "neutral", 0.0),
    ("no doubt", "neutral", 0.0),
]
EMOJI_NAMES = [("📈", "chart showing growth"), ("❤", "very good"), ("😕", "not good")]

ENGLISH_RULES = {
    "Results are good": 2,
    "Results aren't good": 2 * -0.74,
    "Results aren’t good": 2 * -0.74,
    "Results are VERY good!": 2 + 0.293 + 0.733 + 0.292,
    "Results are kind of good": 2 - 0.293,
    "A kind offer": 2,
    "Never so good": 2 * 1.25,
    "No doubt good": 2,
    "The least good year": 2 * -0.74,
    "At least good": 2,
    "Far\N{NO-BREAK SPACE}from\ngood": 2 * -0.74,
    "No growth or profit": 4 * -0.74,
    "No growth, then profit": 2 * -0.74 + 2,
    "The board says no": -1,
    "The kiss of death": -2,
    "The kiss of life": 0,
    "Not in the red": -2 * -0.74,
    "A red hot streak": 3,
    "Drills hit rock solid ground": -2,
    "Good, but in the red": 1 - 3,
    "Output :-( today D:": -1 - 1.733,
    "Output📈📈 ❤️ 🦆": 2 + 2 + 2.293,
    "😕🏽": 2 * -0.74,
}


def make_titles_df(spark, titles):
    return make_df(spark, "id int, title string", list(enumerate(titles)))


def compute_expected_scores(valence_by_title: dict) -> dict:
    scores = {
        title: round(total / math.sqrt(total**2 + 15), 4)
        for title, total in valence_by_title.items()
    }
    return scores | {"": None, None: None}


def score_english_headlines(spark, titles, lexicon=None):
    lexicons = {"en": lexicon or make_df(spark, "english_lexicon", ENGLISH_LEXICON)}
    headlines = make_titles_df(spark, titles).withColumn("language", F.lit("en"))
    return score_sentiment_with_idioms(
        headlines, lexicons, make_df(spark, "emoji_names", EMOJI_NAMES), ["id"]
    )


def test_basic_rules(spark):
    expected = compute_expected_scores(BASIC_RULES)
    scored = score_headlines(
        make_titles_df(spark, expected), make_df(spark, "lexicon", LEXICON), ["id"]
    )
    assert dict(zip(expected, collect_column(scored, "compound", "id"))) == expected


def test_english_rules(spark):
    expected = compute_expected_scores(ENGLISH_RULES)
    assert (
        dict(
            zip(
                expected,
                collect_column(
                    score_english_headlines(spark, expected), "compound", "id"
                ),
            )
        )
        == expected
    )


def test_sentiment_proportions_include_neutral_words(spark):
    scored = score_english_headlines(spark, ["a good year with risk"])
    assert collect_tuples(scored, "positive", "neutral", "negative") == [
        (0.375, 0.375, 0.25)
    ]


def test_sample_lexicon_scores_common_english_with_correct_polarity(spark):
    positive = [
        "Wonderful, amazing results",
        "Shareholders delighted as margins improved",
        "Refinery back on track :)",
    ]
    negative = [
        "Awful quarter, investors angry",
        "Workers killed in tragic explosion",
        "Company failed",
        "Not a success",
    ]
    (lexicon,) = read_tables(spark, get_data_dir("sf0.001"), "english_lexicon")
    scores = collect_column(
        score_english_headlines(spark, positive + negative, lexicon), "compound", "id"
    )
    assert min(scores[: len(positive)]) > 0 > max(scores[len(positive) :])


def test_scoring_uses_only_lexicon_for_title_language(spark):
    rows = [
        (id_, language, "Lucro no trimestre")
        for id_, language in enumerate(("pt", "en", "es"))
    ]
    lexicons = {"pt": [("lucro", "valence", 1.0)], "en": ENGLISH_LEXICON}
    scored = score_sentiment_with_idioms(
        make_df(spark, "id int, language string, title string", rows),
        {
            language: make_df(spark, "lexicon", entries)
            for language, entries in lexicons.items()
        },
        make_df(spark, "emoji_names", []),
        ["id"],
    )
    assert collect_column(scored, "compound", "id") == [0.25, -0.25, 0]


def test_idiom_query_scores_each_titled_article_once_in_both_feeds(spark):
    sample_dir = get_data_dir("sf0.01")
    scored = (
        headline_sentiment_idioms(spark, sample_dir)
        .toPandas()
        .set_index(["feed", "article_id"])
        .sort_index()
    )
    (wire,) = read_tables(spark, sample_dir, "english_headlines")
    assert [(id_,) for id_ in scored.loc["wire"].index] == sorted(
        set(collect_tuples(wire.where("title != ''"), "article_id"))
    )
    assert (scored.loc["wire"].query("language == 'en'")["compound"] != 0).mean() > 0.7
    basic_scores = (
        headline_sentiment(spark, sample_dir)
        .toPandas()
        .set_index("article_id")["compound"]
    )
    portuguese_scores = scored.loc["archive"].query("language == 'pt'")["compound"]
    assert (
        len(scored.loc["archive"]) == len(basic_scores)
        and portuguese_scores.corr(basic_scores) > 0.97
    )


def test_sentiment_label_uses_exact_mean_rounded_half_even(spark):
    totals = make_df(
        spark,
        "points bigint, headlines bigint",
        [(3001, 2), (3003, 2), (-4502, 3), (None, None)],
    )
    expected = [
        (-0.1501, "Negativo"),
        (0, "Neutro"),
        (0.15, "Neutro"),
        (0.1502, "Positivo"),
    ]
    assert collect_tuples(with_sentiment(totals), "sentiment", "label") == expected


@pytest.mark.parametrize("broadcast_limit", [0, 1_000], ids=["joined", "broadcast"])
def test_names_match_as_literal_substrings_within_single_field(spark, broadcast_limit):
    names = {
        "SHORT": "Óleo",
        "LONG": "óleo & gás (S.A.)",
        "SPLIT": "fim\ninício",
        "BLANK": " ",
    }
    companies = make_df(
        spark, "companies", [(ticker, name, 0) for ticker, name in names.items()]
    )
    texts = [
        ("PETRÓLEO", None),
        (None, "x" * 100_000 + "ÓLEO & GÁS (s.a.)"),
        ("o\N{COMBINING ACUTE ACCENT}leo no fim", "início"),
    ]
    rows = [
        {"article_id": id_, "language": "pt", "title": title, "content": content}
        for id_, (title, content) in enumerate(texts)
    ]
    matches = NameIndex(companies, broadcast_limit).ticker_mentions(
        make_df(spark, "articles", rows * 2)
    )
    assert collect_tuples(
        matches, "article_id", "ticker", "in_title", "in_content"
    ) == [
        (0, "SHORT", True, False),
        (1, "LONG", False, True),
        (1, "SHORT", False, True),
    ]


@pytest.mark.parametrize("max_words", [2, 1_000])
def test_name_filter_has_no_false_negatives_even_when_saturated(spark, max_words):
    rng = random.Random(1)
    names = {"".join(rng.choices("abé 📈", k=rng.randint(1, 9))) for _ in range(60)}
    texts = [
        "",
        *("".join(rng.choices("abé 📈", k=rng.randint(1, 300))) for _ in range(30)),
    ]
    name_filter = build_name_filter(
        make_df(spark, "name_key string", [(name,) for name in names]), max_words
    )
    candidates_per_text = name_filter.candidates([text.encode() for text in texts])
    assert [names.intersection(candidates) for candidates in candidates_per_text] == [
        {name for name in names if name in text} for text in texts
    ]


def test_join_fallback_finds_same_mentions_as_broadcast(spark, data_dir):
    articles, companies = read_tables(spark, data_dir, "articles", "companies")
    joined = NameIndex(companies, max_broadcast_characters=0).mentions(articles)
    assert_tables_equal(joined, NameIndex(companies).mentions(articles))
