"""Score document quality with an additive model over full-text statistics."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.additive_model import AdditiveModel, fit_additive_model
from quotemill.llm.batches import (
    WordBatch,
    to_list_array,
    count_pairs,
    map_text_batches,
    is_run_start,
)
from quotemill.llm.corpus import whole_text
from quotemill.llm.labels import (
    sample_deterministically,
    join_sample_texts,
    clean_labels,
)
from quotemill.llm.text_stats import (
    compute_base_counts,
    count_bytes_by_class,
    normalised_entropy,
    safe_ratio,
    word_lengths,
)

MAX_TRAINING_DOCUMENTS = 30_000

# Character classes, identified by their leading UTF-8 byte.
_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "non_ascii": bytes(range(0xC0, 0x100)),
}

FEATURES = (
    "words",
    "word_length",
    "line_length",
    "short_words",
    "long_words",
    "distinct_words",
    "commonest_word",
    "word_entropy",
    "stuttered_words",
    "repeated_words",
    "duplicate_lines",
    "symbols",
    *_CHARACTER_CLASSES,
)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    seed: int = 0,
) -> AdditiveModel:
    """Fit a binary classifier for the 0/1 `label_column` of `labels` on a sample of at most `max_documents` texts.

    Features are computed on the executors, so no text is collected. Unmatched labels, conflicting labels
    and labels with a null id or value are ignored. With no usable labels, the model scores everything 0.5.
    """
    valid_labels = clean_labels(labels, label_column).join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )

    def extract_batch_features(texts: pa.Array) -> dict:
        return {
            "features": to_list_array(
                [len(FEATURES)] * len(texts), extract_text_features(texts).ravel()
            )
        }

    features = map_text_batches(
        extract_batch_features, "features array<double>", F.col("text")
    )
    texts = join_sample_texts(
        documents, sample_deterministically(valid_labels, max_documents, seed)
    )
    sample = texts.select("doc_id", "label", features).toArrow().sort_by("doc_id")
    feature_matrix = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(feature_matrix, sample["label"].to_numpy())


def score_quality(documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add a `score` from 0 to 1 and `weakest_trait`, the feature or feature pair that lowers the score most.

    The score depends only on the text, so duplicate rows get the same score. Null and empty texts are scored
    normally, with all features 0. Ties for `weakest_trait` go to the first term. Requires no shuffle.
    """
    term_names = np.array(
        [" & ".join(FEATURES[index] for index in term) for term in model.tables]
    )

    def score_batch(texts: pa.Array) -> dict:
        features = extract_text_features(texts)
        weakest_terms = model.contributions(features).argmin(axis=0)
        return {
            "score": model.probabilities(features),
            "weakest_trait": term_names[weakest_terms],
        }

    scores = map_text_batches(
        score_batch, "score double, weakest_trait string", whole_text()
    )
    return documents.drop("score", "weakest_trait").select("*", scores)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of `FEATURES` per text. All but the three lengths are fractions, and none uses a word list."""
    words = WordBatch(texts)
    base_counts = compute_base_counts(texts, words)
    n_words = words.counts
    lengths = word_lengths(words)
    text_indices, _, term_freqs = count_pairs(words.texts, words.ids)
    max_term_freqs = np.zeros(len(texts), np.int64)
    np.maximum.at(max_term_freqs, text_indices, term_freqs)
    char_counts = count_bytes_by_class(texts, _CHARACTER_CLASSES) | {
        "symbols": base_counts["n_symbols"]
    }
    features = {
        name: safe_ratio(counts, base_counts["word_chars"])
        for name, counts in char_counts.items()
    } | {
        "words": n_words,
        "word_length": safe_ratio(base_counts["word_chars"], n_words),
        "line_length": safe_ratio(n_words, base_counts["n_lines"]),
        "short_words": safe_ratio(words.total(lengths <= 3), n_words),
        "long_words": safe_ratio(words.total(lengths >= 15), n_words),
        "distinct_words": safe_ratio(
            np.bincount(text_indices, minlength=len(texts)), n_words
        ),
        "commonest_word": safe_ratio(max_term_freqs, n_words),
        "word_entropy": normalised_entropy(text_indices, term_freqs, n_words),
        "stuttered_words": safe_ratio(
            words.total(~is_run_start(words.ids) & ~is_run_start(words.texts)), n_words
        ),
        "repeated_words": safe_ratio(base_counts["n_repeat_words"], n_words),
        "duplicate_lines": safe_ratio(
            base_counts["n_dup_lines"], base_counts["n_lines"]
        ),
    }
    return np.column_stack([features[name] for name in FEATURES])
