"""Score headline polarity using a lexicon table and the five VADER rules (Hutto and Gilbert, 2014).

Titles are exploded into tokens and joined to the lexicon, then window functions apply the rules per title.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotemill.functions.numbers import TOLERANCE

# Published VADER rule weights.
CAPITALS_BOOST = 0.733
DEGREE_DECAY = (1.0, 0.95, 0.9)
NEGATION_FACTOR = -0.74
BEFORE_CONTRAST, AFTER_CONTRAST = 0.5, 1.5
EXCLAMATION_BOOST, MAX_EXCLAMATIONS = 0.292, 4
QUESTION_BOOST, MANY_QUESTIONS_BOOST = 0.18, 0.96
NORMALISER = 15

# Matches a run of non-whitespace characters, excluding leading and trailing ASCII punctuation.
_TOKEN_PATTERN = (
    r"[^\p{IsWhite_Space}\p{Punct}](?:\P{IsWhite_Space}*[^\p{IsWhite_Space}\p{Punct}])?"
)


def tokenize(title: Column) -> Column:
    """Split a title into tokens, preserving order and case."""
    return F.regexp_extract_all(title, F.lit(_TOKEN_PATTERN), 0)


def is_all_caps(token: Column) -> Column:
    """Check whether a token has uppercase letters and no lowercase letters."""
    return token.rlike(r"\p{IsUppercase}") & ~token.rlike(r"\p{IsLowercase}")


def contrast_factor(is_contrast: Column, title_window: WindowSpec) -> Column:
    """Return the weight of the token at `pos`: lower before the first contrast word ("but"), higher after it."""
    unbounded_window = title_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    contrast_pos = F.min(F.when(is_contrast, F.col("pos"))).over(unbounded_window)
    return (
        F.when(F.col("pos") < contrast_pos, BEFORE_CONTRAST)
        .when(F.col("pos") > contrast_pos, AFTER_CONTRAST)
        .otherwise(1.0)
    )


def punctuation_emphasis(title: Column) -> Column:
    """Return the score magnitude added by exclamation and question marks, or null for a null or empty title."""
    exclamation_count, question_count = (
        F.regexp_count(title, F.lit(pattern)) for pattern in ("!", r"\?")
    )
    question_boost = F.when(question_count > 3, MANY_QUESTIONS_BOOST).when(
        question_count > 1, question_count * QUESTION_BOOST
    )
    exclamation_boost = (
        F.least(exclamation_count, F.lit(MAX_EXCLAMATIONS)) * EXCLAMATION_BOOST
    )
    return F.when(title != "", exclamation_boost + question_boost.otherwise(0.0))


def compound_score(valence_sum: Column, emphasis: Column) -> Column:
    """Normalize a title's summed valence to [-1, 1], rounded to four decimals. Emphasis alone scores 0."""
    raw_score = F.when(
        F.abs(valence_sum) >= TOLERANCE, valence_sum + F.signum(valence_sum) * emphasis
    ).otherwise(0.0)
    return F.when(
        emphasis.isNotNull(),
        F.round(raw_score / F.sqrt(raw_score * raw_score + NORMALISER), 4),
    )


def score_headlines(
    headlines: DataFrame, lexicon: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replace each row's `title` with its `compound` score, which is null for a null or empty title.

    `keys` must uniquely identify a row. The lexicon's `kind` is "valence", "degree", "negation" or
    "contrast". Only lexicon matches and each title's first row are shuffled; range frames over token
    positions preserve the original distances.
    """
    passthrough_columns = [name for name in headlines.columns if name != "title"]
    kind, weight = F.col("kind"), F.col("weight")
    tokens = (
        headlines.select(
            *passthrough_columns,
            tokenize(F.col("title")).alias("words"),
            punctuation_emphasis(F.col("title")).alias("emphasis"),
        )
        .withColumn("mixed_case", F.exists("words", lambda word: ~is_all_caps(word)))
        .select(
            *passthrough_columns,
            "emphasis",
            "mixed_case",
            F.posexplode_outer("words").alias("pos", "word"),
        )
        .withColumn("token", F.lower("word"))
        .join(lexicon, "token", "left")
        .filter(kind.isNotNull() | (F.coalesce("pos", F.lit(0)) == 0))
    )

    title_window = Window.partitionBy(*keys).orderBy("pos")
    sign = F.signum(weight)
    has_caps_emphasis = F.col("mixed_case") & is_all_caps(F.col("word"))
    valence = weight + sign * F.when(has_caps_emphasis, CAPITALS_BOOST).otherwise(0.0)
    for distance, decay in enumerate(DEGREE_DECAY, start=1):
        degree_boost = F.sum(F.when(kind == "degree", weight)).over(
            title_window.rangeBetween(-distance, -distance)
        )
        valence += sign * F.coalesce(degree_boost, F.lit(0.0)) * decay
    negation_count = F.count_if(kind == "negation").over(
        title_window.rangeBetween(-len(DEGREE_DECAY), -1)
    )
    valence = (
        valence
        * F.pow(NEGATION_FACTOR, negation_count)
        * contrast_factor(kind == "contrast", title_window)
    )

    return (
        tokens.withColumn("valence", F.when(kind == "valence", valence))
        .groupBy(*passthrough_columns)
        .agg(compound_score(F.sum("valence"), F.max("emphasis")).alias("compound"))
    )


def find_frequent_unscored_words(
    headlines: DataFrame, lexicon: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Find tokens missing from the lexicon whose approximate share of all such tokens is at least `min_share`.

    A frequent-items sketch per task avoids shuffling the vocabulary. The count error is less than
    `min_share * total_tokens / 4`.
    """
    top_k = int(2 / min_share)
    max_items_tracked = int(16 / min_share)
    return (
        headlines.select(F.explode(tokenize(F.col("title"))).alias("word"))
        .select(F.lower("word").alias("token"))
        .join(lexicon, "token", "left_anti")
        .agg(
            F.expr(f"approx_top_k(token, {top_k}, {max_items_tracked})").alias("top"),
            F.count("*").alias("total_tokens"),
        )
        .select(F.inline("top").alias("token", "occurrences"), "total_tokens")
        .filter(F.col("occurrences") >= min_share * F.col("total_tokens"))
    )
