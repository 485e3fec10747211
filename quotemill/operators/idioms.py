"""Headline sentiment using the full English rule set: the five basic rules, idioms, emoticons and emoji.

The rules follow the VADER sentiment analyser (Hutto and Gilbert, 2014). All words and phrases come
from lexicon tables, one per language.
"""

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.operators import scoring

ENGLISH = "en"

_WORD_OR_EMOJI = r"\p{So}|[^\p{So}\p{IsWhite_Space}]+"
_EMOJI_MODIFIERS = r"[\x{FE0E}\x{FE0F}\x{200D}\x{1F3FB}-\x{1F3FF}]"


def primary_language(tag: Column, default: str) -> Column:
    """Return the lowercase primary language subtag ("en" for "en-GB" or "EN"), or `default` if null."""
    return F.coalesce(F.lower(F.substring_index(tag, "-", 1)), F.lit(default))


def score_sentiment_with_idioms(
    headlines: DataFrame,
    lexicons: Mapping[str, DataFrame],
    emoji_names: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Replace `title` with its `compound` score and its `positive`, `neutral` and `negative` proportions.

    Each title is scored only with the lexicon for its `language`, and is neutral if there is none. Unlike
    `score_headlines`, this supports emoticon and phrase entries. Phrases are matched left to right, longest
    first, and count as one term. An `emphasis` entry multiplies the following valences by its weight, and
    a `neutral` entry only prevents its words from scoring. Emoji are replaced with their descriptions.
    In English, words containing "n't" are negations, as is "no" before a word with a valence.
    """
    passthrough_cols = [name for name in headlines.columns if name != "title"]
    words = _join_lexicon_entries(
        _tokenize_headlines(headlines, emoji_names, passthrough_cols), lexicons
    )
    titles = (
        words.repartition(*keys)
        .groupBy(*passthrough_cols)
        .agg(
            F.max("emphasis").alias("emphasis"),
            F.sort_array(F.collect_list("word")).alias("words"),
        )
    )
    terms = titles.select(
        *passthrough_cols,
        "emphasis",
        F.posexplode_outer(_merge_phrases(F.col("words"))).alias("pos", "term"),
    )

    valence = F.col("valence")
    total = F.sum("valence")
    emphasis = F.max("emphasis")
    polarity_sums = {
        "positive": F.sum(F.when(valence > 0, valence + 1).otherwise(0.0))
        + (total > 0).cast("int") * emphasis,
        "neutral": F.count_if((valence == 0) & F.col("pos").isNotNull()),
        "negative": F.sum(F.when(valence < 0, 1 - valence).otherwise(0.0))
        + (total < 0).cast("int") * emphasis,
    }
    proportions = [
        F.round(F.try_divide(value, sum(polarity_sums.values())), 3).alias(name)
        for name, value in polarity_sums.items()
    ]
    compound = scoring.compound_score(total, emphasis).alias("compound")
    return (
        _with_valence(terms, keys)
        .groupBy(*passthrough_cols)
        .agg(compound, *proportions)
    )


def _normalise_quotes(text: Column | str) -> Column:
    return F.translate(text, "‘’“”", "''\"\"")


def _tokenize_headlines(
    headlines: DataFrame, emoji_names: DataFrame, passthrough_cols: list[str]
) -> DataFrame:
    """Explode titles into one row per `written` word, splitting out emoji and expanding them to their descriptions."""
    normalised_title = _normalise_quotes(
        F.regexp_replace("title", _EMOJI_MODIFIERS, "")
    )
    raw_tokens = F.posexplode_outer(
        F.regexp_extract_all(normalised_title, F.lit(_WORD_OR_EMOJI), 0)
    )
    expanded_tokens = F.posexplode_outer(
        F.split(F.coalesce("description", "piece"), " ")
    )
    features = {
        "emphasis": scoring.punctuation_emphasis(F.col("title")),
        "mixed_case": F.col("title").rlike(r"\p{IsLowercase}"),
    }
    return (
        headlines.withColumns(features)
        .select(*passthrough_cols, *features, raw_tokens.alias("place", "piece"))
        .join(
            emoji_names.select(F.col("emoji").alias("piece"), "description"),
            "piece",
            "left",
        )
        .select(
            *passthrough_cols,
            *features,
            "place",
            expanded_tokens.alias("part", "written"),
        )
    )


def _join_lexicon_entries(
    words: DataFrame, lexicons: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a `word` struct with the lexicon entries that start with that word, longest first.

    Matches with punctuation intact take precedence, so that emoticons are recognised.
    """
    phrase = F.split(_normalise_quotes("token"), " ")
    entry = F.struct(
        F.size(phrase).alias("length"), phrase.alias("phrase"), "kind", "weight"
    ).alias("entry")
    tagged_lexicons = (
        lexicon.select(F.lit(language).alias("language"), entry)
        for language, lexicon in lexicons.items()
    )
    entries_by_first_word = (
        functools.reduce(lambda acc, df: acc.union(df), tagged_lexicons)
        .groupBy("language", F.col("entry.phrase")[0])
        .agg(F.sort_array(F.collect_list("entry"), asc=False))
    )
    word = F.struct(
        "place",
        "part",
        "token",
        (F.col("mixed_case") & scoring.is_all_caps(F.col("written"))).alias(
            "stands_out"
        ),
        F.coalesce("as_written", "as_token").alias("entries"),
    )
    return (
        words.withColumn("lowered", F.lower("written"))
        .withColumn("token", F.array_join(scoring.tokenize(F.col("lowered")), ""))
        .join(
            entries_by_first_word.toDF("language", "lowered", "as_written"),
            ["language", "lowered"],
            "left",
        )
        .join(
            entries_by_first_word.toDF("language", "token", "as_token"),
            ["language", "token"],
            "left",
        )
        .withColumn("word", F.when(F.isnotnull("written"), word))
    )


def _merge_phrases(words: Column) -> Column:
    """Merge each lexicon phrase in a title's words into one term, using greedy longest match."""

    def find_longest_match(word: Column, index: Column) -> Column:
        def matches_at_index(entry: Column) -> Column:
            return (entry["length"] == 1) | (
                F.slice(words, index + 1, entry["length"])["token"] == entry["phrase"]
            )

        entry = F.get(F.filter(word["entries"], matches_at_index), 0)
        word_fields = (word[name].alias(name) for name in ("token", "stands_out"))
        return F.struct(index.alias("index"), *word_fields, entry.alias("entry"))

    def append_non_overlapping(acc: Column, term: Column) -> Column:
        previous = F.try_element_at(acc, F.lit(-1))
        overlaps = term["index"] < previous["index"] + previous["entry"]["length"]
        return F.when(overlaps, acc).otherwise(F.array_append(acc, term))

    entry_type = (
        "struct<length: int, phrase: array<string>, kind: string, weight: double>"
    )
    empty_terms = F.array().cast(
        f"array<struct<index: int, token: string, stands_out: boolean, entry: {entry_type}>>"
    )
    return F.aggregate(
        F.transform(words, find_longest_match), empty_terms, append_non_overlapping
    )


def _with_valence(terms: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each term's `valence`, adjusted for all caps, the three preceding terms and contrastive conjunctions."""
    title_window = Window.partitionBy(*keys).orderBy("pos")
    token = F.col("term.token")
    weight = F.col("term.entry.weight")
    kind = F.col("kind")
    is_english = F.col("language") == ENGLISH
    lexicon_kind = F.col("term.entry.kind")
    next_has_valence, second_has_valence = (
        F.lead(lexicon_kind, offset).over(title_window) == "valence"
        for offset in (1, 2)
    )
    resolved_kind = (
        F.when(
            is_english
            & (F.col("term.entry.phrase") == F.array(F.lit("no")))
            & (next_has_valence | second_has_valence),
            "no",
        )
        .when(is_english & lexicon_kind.isNull() & token.contains("n't"), "negation")
        .otherwise(lexicon_kind)
    )

    def lag_in_title(value: Column, offset: int) -> Column:
        return F.lag(value, offset).over(title_window)

    caps_boost = F.when(F.col("term.stands_out"), scoring.CAPITALS_BOOST).otherwise(0.0)
    degree_boost = F.when(kind == "degree", weight + F.signum(weight) * caps_boost)
    scale = F.when(kind.isin("negation", "no"), scoring.NEGATION_FACTOR).when(
        kind == "emphasis", weight
    )
    boost = caps_boost
    factor = scoring.contrast_factor(kind == "contrast", title_window)
    for offset, decay in enumerate(scoring.DEGREE_DECAY, start=1):
        boost += F.coalesce(lag_in_title(degree_boost, offset), F.lit(0.0)) * decay
        # "No" negates the third term after it only if that term follows "or", as in "no growth or profit".
        is_out_of_scope = (
            F.lit(offset > 2)
            & (lag_in_title(kind, offset) == "no")
            & (lag_in_title(token, 1) != "or")
        )
        factor *= F.coalesce(
            F.when(is_out_of_scope, 1.0), lag_in_title(scale, offset), F.lit(1.0)
        )
    valence = F.when(
        kind == "valence", (weight + F.signum(weight) * boost) * factor
    ).otherwise(0.0)
    return terms.withColumn("kind", resolved_kind).withColumn("valence", valence)
