"""Detect benchmark contamination in documents, including copies with substituted numbers, names and units.

Both sides are normalised to templates that replace these tokens with typed placeholders (slots), and sliding
windows over the templates are joined on their hashes. Matching windows with the same offset between item and
document form a passage. A passage counts if its slots are substituted consistently, as in parameterised
matching (Baker, 1993): "Ann pays Bob, and Bob pays Ann" matches "Eva pays Tom, and Tom pays Eva", but not
the same sentence with four different names. Exact window matches always count.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.corpus import text_hash, whole_text, exclude_documents
from quotemill.operators.joins import salted_join, bloom_prefilter
from quotemill.session import checkpoint

# Units of length, mass, volume, time, money and ratio. Matched only after a number, with an optional plural "s".
UNITS = """
    mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch inches foot feet ft
    yard mile mph mg g kg milligram gram kilogram ton tonne ounce oz pound lb ml l milliliter millilitre liter litre
    cup pint quart gallon ms sec second min minute h hr hour day week month year cent dollar euro yen rupee peso
    usd eur gbp percent degree
""".split()

# Numbers that are written as one word.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
""".split()

# Pronouns that change along with a name. They are not slots, since "her" can map to both "him" and "his".
PRONOUNS = "he she him her his hers himself herself".split()


def _build_alternation(words: list[str]) -> str:
    """Build a case-insensitive regex for ASCII words. A prefix lookahead rejects most tokens early."""
    prefix_pattern = "".join(
        f"[{''.join(sorted(set(letters)))}]" for letters in zip(*words)
    )
    return f"(?i:(?={prefix_pattern})(?:{'|'.join(words)}))"


_LETTER = r"[\p{L}\p{M}]"
_DIGITS = r"\p{N}(?:[\p{N}.,]*\p{N})?"
_NUMBER_WORD = f"{_build_alternation(NUMBER_WORDS)}(?!{_LETTER})"
_UNIT = f"{_build_alternation(UNITS)}[sS]?"
_CAPITALISED = rf"\p{{Lu}}\p{{Ll}}{_LETTER}*+"

# Matches a number or name whose tokens are separated by a single space or hyphen, or any other word.
_PHRASE = rf"(?:{_DIGITS}|{_NUMBER_WORD})(?:[ -]{_NUMBER_WORD})*+|{_CAPITALISED}(?:[ -]{_CAPITALISED})*+|{_LETTER}++"

_DOCUMENT = ("doc_id", "text_hash")
_ITEM = ("item_id", "item_hash", "item_tokens")


@dataclass(frozen=True)
class ContaminationConfig:
    """Contamination thresholds. Tokens are runs of letters and numbers; case and punctuation are ignored.

    Windows are `window` tokens long, and a shorter item is a single window. Items with fewer than
    `min_item_tokens` are skipped because they could match by chance. A window with fewer than `min_words`
    non-slot tokens is too generic as a template and must match exactly.

    A passage's consistency is 1 if the item's and the document's slot values map one-to-one, and
    decreases with each value that maps to several others. Below `min_consistency`, only the passage's
    exact window matches count. An item has leaked if one passage covers at least `min_passage` of its
    tokens, or all passages together cover at least the fraction `min_coverage`.

    Each text is tokenized in two ways, identified by the `reading` column. The first does not detect
    names, so copies match regardless of case. The second treats capitalised words as names, and multi-word
    names or numbers ("Mary Ann", "twenty-five") as single tokens. Names are compared by their last word.
    A match in either tokenization is conclusive if its exact window matches or one contiguous run of tokens
    meet the thresholds. Otherwise its gaps may hide conflicting names, so the tokenization that matches
    more of the item determines the result.
    """

    window: int = 8
    min_item_tokens: int = 5
    min_words: int = 4
    min_consistency: float = 0.8
    min_passage: int = 13
    min_coverage: float = 0.7


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return one row per document (`doc_id`, `text_hash`) and benchmark `item_id` found in it.

    `coverage` is the fraction of the item's tokens that matched, and `changed_slots` is the number of those
    with a substituted value. A fixed-size Bloom filter discards nearly all windows before the shuffle.

    Null or empty texts and items never match. Duplicate rows in either table count once, rows with the
    same id but different texts are treated separately, and a null id is treated like any other id.
    """
    benchmark_windows = checkpoint(_build_benchmark_windows(benchmark, config))
    widths = [
        row.width for row in benchmark_windows.select("width").distinct().collect()
    ]
    templates = _build_templates(documents.select("doc_id", text_hash(), "text"))
    windows = _explode_windows(
        templates.withColumn("width", F.explode(F.lit(widths).cast("array<int>")))
    )
    candidates = _with_join_keys(
        _slice_windows(bloom_prefilter(windows, benchmark_windows, "shape")),
        [*_DOCUMENT, "reading", "start"],
        config,
    )
    benchmark_lookup = benchmark_windows.select(
        *_ITEM,
        "key",
        "copies_only",
        F.col("start").alias("item_start"),
        F.col("values").alias("originals"),
    )
    return _select_contaminated_pairs(
        _passages(salted_join(candidates, benchmark_lookup, ["key"], "doc_id")), config
    )


def build_contamination_report(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return each input row's `doc_id`, a `contaminated` flag, and a summary of its `find_contamination` results.

    The summary has the sorted `item_ids`, the maximum `coverage` (0 if none), and whether any match was
    `reparameterised`.
    """
    contamination = (
        find_contamination(documents, benchmark, config)
        .groupBy(F.struct(*_DOCUMENT).alias("document"))
        .agg(
            F.array_sort(F.collect_set("item_id")).alias("item_ids"),
            F.max("coverage").alias("coverage"),
            F.bool_or(F.col("changed_slots") > 0).alias("reparameterised"),
        )
    )
    document_keys = documents.select(F.struct("doc_id", text_hash()).alias("document"))
    return document_keys.join(contamination, "document", "left").select(
        "document.doc_id",
        F.isnotnull("coverage").alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("coverage", F.lit(0.0)).alias("coverage"),
        F.coalesce("reparameterised", F.lit(False)).alias("reparameterised"),
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the documents flagged by `find_contamination` and return the rest unchanged."""
    return exclude_documents(
        documents, find_contamination(documents, benchmark, config)
    )


def _extract_phrases() -> Column:
    """Return the text's phrases separated and padded by single spaces, with each phrase's tokens hyphenated."""
    tab_separated = F.array_join(
        F.regexp_extract_all(whole_text(), F.lit(_PHRASE), 0), "\t"
    )
    return F.concat(
        F.lit(" "),
        _replace_literal(_replace_literal(tab_separated, " ", "-"), "\t", " "),
        F.lit(" "),
    )


def _replace_literal(text: Column | str, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def _casefold_tokens(text: Column) -> Column:
    """Split space-separated text into case-folded tokens. Sharp s becomes "ss" to match its uppercase form."""
    return F.split(_replace_literal(F.lower(text), "ß", "ss"), " ")


def _substitute_placeholders(phrases_col: str) -> Column:
    """Replace numbers, their units and pronouns with one placeholder per token. Used by both tokenizations."""
    text = F.regexp_replace(
        phrases_col, rf"([ -])(?:{_DIGITS}|{_NUMBER_WORD})", "$1<number>"
    )
    text = F.regexp_replace(text, f"<number>([ -]){_UNIT}(?=[ -])", "<number>$1<unit>")
    return F.regexp_replace(
        text, f"([ -]){_build_alternation(PRONOUNS)}(?=[ -])", "$1he/she"
    )


def _build_templates(texts: DataFrame) -> DataFrame:
    """Replace `text` with one row per tokenization: its `tokens` and a `template` of placeholders and case-folded words."""
    merged_numbers = _replace_literal("nameless", "-<number>", "")
    masked_names = F.regexp_replace(
        merged_numbers, r" (?:\p{Lu}\p{Ll}|he/she-|<unit>-)[^ ]*", " <name>"
    )
    word_level = F.array(
        _replace_literal("phrases", "-", " "), _replace_literal("nameless", "-", " ")
    )
    tokenizations = F.array_distinct(
        F.array(word_level, F.array("phrases", masked_names))
    )
    tokens, template = (F.trim(F.col("forms")[i]) for i in (0, 1))
    other_cols = texts.drop("text").columns
    return (
        texts.withColumn("phrases", _extract_phrases())
        .withColumn("nameless", _substitute_placeholders("phrases"))
        .select(
            *other_cols,
            F.posexplode(F.when(F.trim("phrases") != "", tokenizations)).alias(
                "reading", "forms"
            ),
        )
        .select(
            *other_cols,
            "reading",
            F.split(tokens, " ").alias("tokens"),
            _casefold_tokens(template).alias("template"),
        )
    )


def _explode_windows(templates: DataFrame) -> DataFrame:
    """Return one row per sliding window, with its `start` and the hash of its template slice as `shape`."""
    last_start = F.size("tokens") - F.col("width")
    starts = F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start)))
    return templates.withColumn("start", starts).withColumn(
        "shape", F.xxhash64(_window_slice("template"))
    )


def _window_slice(col_name: str) -> Column:
    return F.slice(col_name, F.col("start") + 1, F.col("width"))


def _slice_windows(windows: DataFrame) -> DataFrame:
    """Slice `tokens` and `template` to each window, in a separate step to avoid materialising the full text per row."""
    return windows.withColumns(
        {col_name: _window_slice(col_name) for col_name in ("tokens", "template")}
    )


def _with_join_keys(
    windows: DataFrame, columns: list[str], config: ContaminationConfig
) -> DataFrame:
    """Select `columns` from sliced windows, plus the join `key`, case-folded `values` and a `slots` mask."""

    def normalise_token(token: Column, template_token: Column) -> Column:
        return F.when(
            template_token == "<name>", F.substring_index(token, "-", -1)
        ).otherwise(token)

    values = F.zip_with(
        _casefold_tokens(F.array_join("tokens", " ")), "template", normalise_token
    )
    slots = F.transform(
        "template", lambda template_token: template_token.startswith("<")
    )
    has_enough_words = F.size(F.array_remove(slots, True)) >= config.min_words
    join_key = F.when(has_enough_words, F.col("shape")).otherwise(
        F.xxhash64("shape", values)
    )
    return windows.select(
        *columns, join_key.alias("key"), values.alias("values"), slots.alias("slots")
    )


def _build_benchmark_windows(
    benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    items = (
        _build_templates(
            benchmark.select("item_id", F.xxhash64("text").alias("item_hash"), "text")
        )
        .withColumn("item_tokens", F.size("tokens"))
        .filter(F.col("item_tokens") >= config.min_item_tokens)
    )
    templates = items.withColumn("width", F.least("item_tokens", F.lit(config.window)))
    windows = _add_leading_unit_variants(_slice_windows(_explode_windows(templates)))
    return _with_join_keys(
        windows, [*_ITEM, "width", "start", "shape", "copies_only"], config
    ).distinct()


def _add_leading_unit_variants(windows: DataFrame) -> DataFrame:
    """Add an exact-match-only (`copies_only`) template variant for each sliced window that may start with a unit.

    Whether the word is a unit depends on the token before the window, which may differ in a copy.
    """
    template_head = F.col("template")[0]
    first_word = F.lower(F.col("tokens")[0])
    variants = F.when(
        first_word.rlike(f"^{_UNIT}$"),
        F.array(template_head, first_word, F.lit("<unit>")),
    ).otherwise(F.array(template_head))
    template = F.concat(F.array("opening"), F.slice("template", 2, F.col("width") - 1))
    return windows.withColumn(
        "opening", F.explode(F.array_distinct(variants))
    ).withColumns(
        {
            "template": template,
            "shape": F.xxhash64(template),
            "copies_only": F.col("opening") != template_head,
        }
    )


def _passages(matches: DataFrame) -> DataFrame:
    """Group window matches into passages and compute each passage's slot `consistency`.

    `places` holds the matched token positions in the item, `copied` those in exact window matches,
    and `changed` those with a substituted value.
    """
    aligned_tokens = F.posexplode(F.arrays_zip("originals", "values", "slots")).alias(
        "offset", "token"
    )
    item_value = F.col("token.originals")
    doc_value = F.col("token.values")
    is_slot = F.col("token.slots") & ~F.col("copies_only")
    position = F.col("item_start") + F.col("offset")

    def count_distinct(slot_value: Column) -> Column:
        return F.size(F.collect_set(F.when(is_slot, slot_value)))

    consistency = F.try_divide(
        F.least(count_distinct(item_value), count_distinct(doc_value)),
        count_distinct(F.concat_ws(" ", item_value, doc_value)),
    )
    return (
        matches.withColumn("is_copy", F.col("originals") == F.col("values"))
        .filter(F.col("is_copy") | ~F.col("copies_only"))
        .select("*", aligned_tokens)
        .groupBy(
            *_DOCUMENT,
            *_ITEM,
            "reading",
            (F.col("start") - F.col("item_start")).alias("shift"),
        )
        .agg(
            F.collect_set(position).alias("places"),
            F.collect_set(F.when(F.col("is_copy"), position)).alias("copied"),
            F.collect_set(F.when(item_value != doc_value, position)).alias("changed"),
            F.coalesce(consistency, F.lit(1.0)).alias("consistency"),
        )
    )


def _longest_consecutive_run(positions: Column) -> Column:
    """Return the length of the longest run of consecutive positions."""

    def update_run(acc: Column, position: Column) -> Column:
        previous, length, max_length = (acc[i] for i in range(3))
        new_length = F.when(position == previous + 1, length + 1).otherwise(1)
        return F.array(position, new_length, F.greatest(new_length, max_length))

    return F.aggregate(F.sort_array(positions), F.lit([-1, 0, 0]), update_run)[2]


def _select_contaminated_pairs(
    passages: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return the contaminated (document, item) pairs, with metrics from the best qualifying tokenization."""

    def count_positions(positions: Column | str) -> Column:
        return F.size(F.array_distinct(F.flatten(F.collect_set(positions))))

    def meets_threshold(passage_tokens: Column, total_tokens: Column) -> Column:
        return (passage_tokens >= config.min_passage) | (
            total_tokens / F.col("item_tokens") >= config.min_coverage
        )

    is_consistent = F.col("consistency") >= config.min_consistency
    valid_positions = F.when(is_consistent, F.col("places")).otherwise(F.col("copied"))
    longest_run = F.max(_longest_consecutive_run(valid_positions))
    tokenization_stats = passages.groupBy(*_DOCUMENT, *_ITEM, "reading").agg(
        count_positions("places").alias("matched"),
        count_positions(valid_positions).alias("counted"),
        meets_threshold(
            F.max(F.size(valid_positions)), count_positions(valid_positions)
        ).alias("has_leaked"),
        (
            meets_threshold(F.max(F.size("copied")), count_positions("copied"))
            | meets_threshold(longest_run, longest_run)
        ).alias("stands"),
        (count_positions(valid_positions) / F.col("item_tokens")).alias("coverage"),
        count_positions(F.when(is_consistent, F.col("changed"))).alias("changed_slots"),
    )
    is_contaminated = (
        F.bool_or("stands") | F.max(F.struct("matched", "has_leaked"))["has_leaked"]
    )
    rank_key = F.struct("has_leaked", "counted", "coverage", -F.col("changed_slots"))
    return (
        tokenization_stats.groupBy(*_DOCUMENT, "item_id", "item_hash")
        .agg(
            is_contaminated.alias("is_leak"),
            F.max_by(F.struct("coverage", "changed_slots"), rank_key).alias("best"),
        )
        .filter("is_leak")
        .select(*_DOCUMENT, "item_id", "best.coverage", "best.changed_slots")
    )
