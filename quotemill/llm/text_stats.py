"""Basic statistics for batches of texts, shared by the quality rules and the quality classifier."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quotemill.llm.batches import (
    WordBatch,
    spans_to_mask,
    is_duplicated,
    count_pairs,
    mix64,
    hash_spans,
    get_utf8_buffers,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3


def compute_base_counts(texts: pa.Array, words: WordBatch) -> dict[str, np.ndarray]:
    """Count words, word characters, symbols, lines, duplicate lines and words in repeated windows per text."""
    n_lines, n_distinct_lines = _count_lines(texts)
    return {
        "n_words": words.counts,
        "word_chars": words.total(word_lengths(words)),
        "n_symbols": count_bytes_by_class(texts, {"symbols": SYMBOLS})["symbols"],
        "n_lines": n_lines,
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": words.total(_in_repeated_window(words)),
    }


def word_lengths(words: WordBatch) -> np.ndarray:
    """Return the length of each word in characters."""
    return pc.utf8_length(words.vocabulary).to_numpy()[words.ids]


def count_bytes_by_class(
    texts: pa.Array, byte_classes: Mapping[str, bytes]
) -> dict[str, np.ndarray]:
    """Count the bytes in each text that belong to each named byte class."""
    data, byte_offsets = get_utf8_buffers(texts)
    raw_bytes, counts = data.tobytes(), {}
    for name, members in byte_classes.items():
        is_member = np.frombuffer(
            raw_bytes.translate(bytes(byte in members for byte in range(256))), bool
        )
        counts[name] = np.diff(np.searchsorted(np.flatnonzero(is_member), byte_offsets))
    return counts


def safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide by a count clamped to at least 1, so that 0 / 0 returns 0."""
    return numerator / np.maximum(denominator, 1)


def normalised_entropy(
    group_ids: np.ndarray, counts: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Return the entropy of each group's item counts, normalised by that of a diverse text of equal length.

    Entropy grows logarithmically with length until most of a text's vocabulary has appeared, and then
    levels off. The normaliser follows the same curve, so short and long texts get comparable values.
    """
    probabilities = counts / totals[group_ids]
    entropy = np.bincount(
        group_ids, -probabilities * np.log2(probabilities), len(totals)
    )
    saturation_length = 400
    return entropy / np.log2(
        np.maximum(totals * saturation_length / (totals + saturation_length), 2)
    )


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines per text."""
    lines = pc.split_pattern(texts, "\n")
    encoded = lines.flatten().dictionary_encode()
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy() > 0
    )
    text_indices, line_ids, counts = count_pairs(
        pc.list_parent_indices(lines).to_numpy(), encoded.indices.to_numpy()
    )
    return np.bincount(
        text_indices, counts * has_word[line_ids], len(texts)
    ), np.bincount(text_indices, has_word[line_ids], len(texts))


def _in_repeated_window(words: WordBatch) -> np.ndarray:
    starts = words.window_starts(REPEAT_WINDOW)
    text_word_hashes = mix64(words.texts << 32 | words.ids)
    starts = starts[
        is_duplicated(hash_spans(text_word_hashes, starts, starts + REPEAT_WINDOW))
    ]
    return spans_to_mask(starts, starts + REPEAT_WINDOW, len(words))
