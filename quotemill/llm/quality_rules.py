"""Filter out documents whose tokenizer metrics are outliers for their language and script.

Public vocabularies were trained on typical text. They split noise into short tokens, fall back to bytes
for unknown characters, and produce few distinct tokens for repetitive text. Typical values vary by
language, so the accepted bounds are derived from the corpus itself.
"""

import unicodedata
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.llm.batches import WordBatch, count_pairs, map_text_batches
from quotemill.llm.corpus import text_hash, whole_text, exclude_documents
from quotemill.llm.text_stats import (
    compute_base_counts,
    normalised_entropy,
    safe_ratio,
    word_lengths,
)
from quotemill.llm.vocabularies import Vocabulary, load_vocabulary
from quotemill.operators.joins import salted_join
from quotemill.session import checkpoint

VOCABULARIES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
METRIC_COLUMNS = ("chars_per_token", "byte_fallback_share", "token_entropy")

_PEER_GROUP_KEYS = ("script", "length_class", "language")


class Tolerance(NamedTuple):
    """Minimum distance of the bounds `below` and `above` the median. None leaves that side unbounded."""

    below: float | None
    above: float | None


METRIC_TOLERANCES = {
    "chars_per_token": Tolerance(0.45, 1.0),
    "byte_fallback_share": Tolerance(None, 0.05),
    "token_entropy": Tolerance(0.04, None),
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality filtering.

    A document needs at least `min_words` words, with at most `max_repeat_percent` of them in repeated trigrams.
    Each metric must then be within `spreads` interquartile ranges of the peer group median, or within its
    `leeways` if those are wider. A peer group is the distinct texts with the same script, length (within a
    factor of two) and language. Groups smaller than `min_peers` fall back to ignoring language, then length;
    a script with too few peers has no bounds. `vocabularies` are files in `vocabulary_dir`, which defaults
    to the directory set by TOKENIZER_DIR.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    spreads: float = 3.0
    leeways: Mapping[str, Tolerance] = field(default_factory=METRIC_TOLERANCES.copy)
    min_peers: int = 20
    vocabularies: Sequence[str] = VOCABULARIES
    vocabulary_dir: str | None = None


def evaluate_documents(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return counts, metrics, a `kept` flag and any rejection `reason` for each (`doc_id`, `text`, `lang`) row.

    `n_dup_lines` counts non-blank lines that duplicate an earlier line. `base_failed` flags texts that are
    too short or too repetitive, including null and empty ones; these are excluded when computing bounds.
    Metrics are computed on words only and averaged over the vocabularies, and `token_entropy` is
    normalised by text length. Bounds are inclusive.

    A null language is treated as a separate language. Every input row yields one output row, regardless of
    its id. Texts are deduplicated before computing bounds, so duplicates cannot skew them.
    """
    metrics = checkpoint(_compute_metrics(documents, rules))
    bounds = _compute_peer_bounds(metrics.filter(~F.col("base_failed")), rules)
    outlier_reasons = [
        F.when(~F.col(name).between(*_get_metric_bounds(name)), name)
        for name in rules.leeways
    ]
    reason = F.coalesce(
        F.when(F.col("n_words") < rules.min_words, "too_short"),
        F.when(F.col("base_failed"), "repetitive"),
        *outlier_reasons,
    )
    return salted_join(metrics, bounds, _PEER_GROUP_KEYS, "doc_id", "left").select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        reason.isNull().alias("kept"),
        reason.alias("reason"),
        "script",
        *METRIC_COLUMNS,
        "text_hash",
    )


def filter_documents(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_documents`, unchanged.

    Rows with the same id and text are all dropped if any of them is rejected.
    """
    return exclude_documents(
        documents, evaluate_documents(documents, rules).filter("not kept")
    )


def _compute_metrics(documents: DataFrame, rules: QualityRules) -> DataFrame:
    vocabularies = [
        load_vocabulary(name, rules.vocabulary_dir) for name in rules.vocabularies
    ]

    def compute_batch_metrics(texts: pa.Array) -> dict:
        words = WordBatch(texts)
        counts = compute_base_counts(texts, words)
        unique_words = words.vocabulary.to_numpy(zero_copy_only=False).tolist()
        metrics = [
            _compute_tokenizer_metrics(
                words, unique_words, counts["word_chars"], vocabulary
            )
            for vocabulary in vocabularies
        ]
        return (
            counts
            | dict(zip(METRIC_COLUMNS, np.mean(metrics, axis=0)))
            | {"script": _detect_dominant_scripts(words)}
        )

    columns = [
        *(f"{name} bigint" for name in COUNT_COLUMNS),
        *(f"{name} double" for name in METRIC_COLUMNS),
        "script string",
    ]
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    return (
        documents.select(
            "doc_id", text_hash(), whole_text("lang").alias("language"), "text"
        )
        .select(
            "doc_id",
            "text_hash",
            "language",
            map_text_batches(compute_batch_metrics, ", ".join(columns), whole_text()),
        )
        .withColumn("base_failed", (n_words < rules.min_words) | is_repetitive)
        .withColumn("length_class", F.length(F.bin(n_words)))
    )


def _compute_tokenizer_metrics(
    words: WordBatch,
    unique_words: list[str],
    word_chars: np.ndarray,
    vocabulary: Vocabulary,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the three `METRIC_COLUMNS` for one vocabulary. Each distinct word is encoded once."""
    encoded = vocabulary.encode_words(unique_words).take(words.ids)
    tokens_per_word = pc.list_value_length(encoded).to_numpy()
    text_indices, tokens, counts = count_pairs(
        np.repeat(words.texts, tokens_per_word), encoded.flatten().to_numpy()
    )
    n_tokens = words.total(tokens_per_word)
    n_fallbacks = np.bincount(
        text_indices, counts * vocabulary.is_byte_fallback[tokens], len(n_tokens)
    )
    return (
        safe_ratio(word_chars, n_tokens),
        safe_ratio(n_fallbacks, n_tokens),
        normalised_entropy(text_indices, counts, n_tokens),
    )


def _detect_dominant_scripts(words: WordBatch) -> np.ndarray:
    """Return each text's dominant script by character count.

    Words are classified by their first character. The result is "none" if no word starts with a letter.
    """
    initials = pc.utf8_slice_codeunits(words.vocabulary, 0, 1).dictionary_encode()
    scripts = [
        _get_unicode_script(initial) for initial in initials.dictionary.to_pylist()
    ]
    names = ["none", *sorted(set(scripts) - {"none"})]
    script_ids = np.array([names.index(script) for script in scripts], np.int64)[
        initials.indices.to_numpy()
    ][words.ids]
    weights = word_lengths(words) * (script_ids > 0)
    char_counts = np.bincount(
        words.texts * len(names) + script_ids, weights, len(words.counts) * len(names)
    )
    return np.array(names)[char_counts.reshape(-1, len(names)).argmax(axis=1)]


def _get_unicode_script(character: str) -> str:
    """Infer a letter's script from the first word of its Unicode name, e.g. CYRILLIC SMALL LETTER A."""
    return (
        unicodedata.name(character, "none").split()[0].lower()
        if character.isalpha()
        else "none"
    )


def _compute_peer_bounds(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute each peer group's bounds (`bands`) from exact quartiles of a histogram that does not grow with the corpus."""

    def build_bounds(name: str, tolerance: Tolerance) -> Column:
        quartiles = F.percentile(
            F.when(F.col("key") == name, F.col("value")),
            [0.25, 0.5, 0.75],
            F.col("texts"),
        )
        iqr_margin = rules.spreads * (quartiles[2] - quartiles[0])
        below, above = (
            F.greatest(iqr_margin, F.lit(float("inf") if margin is None else margin))
            for margin in tolerance
        )
        return F.array(quartiles[1] - below, quartiles[1] + above).alias(name)

    rounded = F.map_from_arrays(
        F.lit(list(METRIC_COLUMNS)),
        F.array(*(F.round(name, 3) for name in METRIC_COLUMNS)),
    )
    values = (
        metrics.select(*_PEER_GROUP_KEYS, *METRIC_COLUMNS, "text_hash")
        .distinct()
        .select(*_PEER_GROUP_KEYS, F.explode(rounded))
    )
    grouping_sets = [[*_PEER_GROUP_KEYS[:depth], "key", "value"] for depth in (3, 2, 1)]
    histograms = values.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        F.count("*").alias("texts")
    )
    has_enough_peers = F.sum("texts") >= rules.min_peers * len(METRIC_COLUMNS)
    bounds = F.when(
        has_enough_peers,
        F.struct(*(build_bounds(*item) for item in rules.leeways.items())),
    )
    groups = histograms.groupBy(*_PEER_GROUP_KEYS).agg(bounds.alias("bands"))
    fallback_bounds = [
        F.max(F.when(F.isnull(_PEER_GROUP_KEYS[depth]), F.col("bands"))).over(
            Window.partitionBy(*_PEER_GROUP_KEYS[:depth])
        )
        for depth in (2, 1)
    ]
    return groups.withColumn("bands", F.coalesce("bands", *fallback_bounds)).filter(
        F.isnotnull("language")
    )


def _get_metric_bounds(name: str) -> tuple[Column, Column]:
    bounds = F.col("bands")[name]
    return bounds[0], bounds[1]
