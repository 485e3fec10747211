"""Tests for substring deduplication against brute-force n-gram counting."""

import random
from collections import Counter

import pytest

from quotemill.llm.substring_dedup import RepeatedPassages
from tests.helpers import collect_dicts, collect_tuples
from tests.llm.samples import (
    documents,
    generate_words,
    text,
    with_conflicting_columns,
    split_words,
)


def find_removed_positions(texts: list[str | None], window: int) -> list[set[int]]:
    words_by_doc = [split_words(doc_text) for doc_text in texts]
    ngrams_by_doc = [
        [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for words in words_by_doc
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    duplicate_starts = [
        [start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
        for ngrams in ngrams_by_doc
    ]
    return [
        {start + offset for start in starts for offset in range(window)}
        for starts in duplicate_starts
    ]


@pytest.mark.parametrize(
    ("window", "automaton_words"), [(1, 400_000), (6, 50), (35, 400_000)]
)
def test_removes_exactly_the_words_in_duplicate_ngrams(spark, window, automaton_words):
    rng = random.Random(window)
    shared_words = generate_words(0, 40 * window)
    texts = [None, "", " \n", "ha " * 80, "ho hi " * 19, "é 日本 😀 " * 14]
    for seed in range(1, 80):
        excerpts = [
            shared_words[
                (start := rng.randrange(len(shared_words))) : start
                + rng.randint(0, 2 * window)
            ]
            for _ in range(2)
        ]
        words = [
            *excerpts[0],
            *generate_words(seed, rng.randint(0, 2)),
            *excerpts[1],
            *rng.choices("ab", k=rng.randint(0, 9)),
        ]
        texts.append(
            "".join(rng.choice([" ", " ", "\n", "\t "]) + word for word in words)
        )
    deduped_df = RepeatedPassages(
        documents(spark, texts), window, shard_bytes=3_000
    ).remove(automaton_words)
    for row, doc_text, removed_positions in zip(
        collect_dicts(deduped_df, "doc_id"),
        texts,
        find_removed_positions(texts, window),
        strict=True,
    ):
        words = split_words(doc_text)
        assert split_words(row["text"]) == [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        assert (row["n_words"], row["n_removed"]) == (
            len(words),
            len(removed_positions),
        )
        assert {
            position
            for span in row["removed_spans"]
            for position in range(*span.values())
        } == removed_positions


def test_splits_passages_where_occurrences_change(spark):
    repeats = RepeatedPassages(
        documents(spark, ["a b c d e f x", "y\na b  c d e f", "z\tc d e \nw w"]),
        window=3,
    )
    assert collect_tuples(repeats.passages(), "passage", "occurrences") == [
        ("a b c d", 2),
        ("c d e", 3),
        ("d e f", 2),
    ]
    assert collect_tuples(repeats.remove(), "doc_id", "text") == [
        (0, "x"),
        (1, "y\n"),
        (2, "z\tw w"),
    ]


def test_handles_long_texts_duplicate_rows_and_conflicting_columns(spark):
    long_text = f"{text(1, 100_000)} {'w' * 300_000}"
    short_text = text(2, 35)
    rows = [
        (1, f"first {long_text}"),
        (None, f"{long_text} last"),
        (2, short_text),
        (2, short_text),
        (3, text(3, 34)),
        (3, text(3, 34)),
    ]
    deduped_df = RepeatedPassages(
        with_conflicting_columns(documents(spark, rows))
    ).remove()
    expected = [
        (1, "first "),
        (2, ""),
        (2, ""),
        (3, text(3, 34)),
        (3, text(3, 34)),
        (None, "last"),
    ]
    assert collect_tuples(deduped_df, "doc_id", "text", "shard", "others") == [
        (*row, "extra", "extra") for row in expected
    ]
