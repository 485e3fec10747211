"""Tests for text counts and metrics against pure Python, and for quality thresholds on synthetic low-quality text."""

import math
import os
from collections import Counter

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm.batches import WordBatch
from quotemill.llm.quality_rules import (
    COUNT_COLUMNS,
    QualityRules,
    filter_documents,
    evaluate_documents,
)
from quotemill.llm.text_stats import compute_base_counts
from tests.helpers import collect_dicts, collect_tuples
from tests.llm.samples import (
    documents,
    generate_words,
    text,
    with_conflicting_columns,
    split_words,
)


def plain_counts(value: str | None) -> list[int]:
    words = split_words(value)
    lines = [line for line in (value or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map((value or "").count, "#*$%&|<>"))
    return [
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


@given(
    st.lists(
        st.text("ab  \n\n\t\r\v\x1c\xa0é😀#<", max_size=60), min_size=1, max_size=5
    )
)
@settings(deadline=None)
def test_counts_match_python_reference(texts):
    batch = pa.array(["sliced off", *texts])[1:]
    counts = compute_base_counts(batch, WordBatch(batch))
    assert [
        [counts[name][i] for name in COUNT_COLUMNS] for i in range(len(texts))
    ] == list(map(plain_counts, texts))


def test_token_metrics_match_full_text_encoding(spark):
    texts = [
        "The quick brown fox\njumps over the 🦊 den, the den.",
        "Привет, как твои дела? ok",
        "12 + 3",
    ]
    rules = QualityRules(vocabularies=["piece_bpe_32k.model"])
    tokenizer = sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], rules.vocabularies[0])
    )
    results = collect_dicts(
        evaluate_documents(documents(spark, texts), rules), "doc_id"
    )
    assert [row["script"] for row in results] == ["latin", "cyrillic", "none"]
    for row, doc_text in zip(results, texts):
        tokens = tokenizer.encode(" ".join(split_words(doc_text)))
        n_tokens = len(tokens)
        entropy = -sum(
            count / n_tokens * math.log2(count / n_tokens)
            for count in Counter(tokens).values()
        )
        assert row["chars_per_token"] == pytest.approx(row["word_chars"] / n_tokens)
        assert row["byte_fallback_share"] == pytest.approx(
            sum(map(tokenizer.is_byte, tokens)) / n_tokens
        )
        assert row["token_entropy"] == pytest.approx(
            entropy / math.log2(400 * n_tokens / (400 + n_tokens))
        )


def test_applies_per_language_thresholds(spark, no_broadcasts):
    def make_accented_text(seed: int) -> str:
        return text(seed, 100).translate(str.maketrans("aeiou", "ăěīőů"))

    low_entropy_text = " | ".join(generate_words(1, 50))
    cases = [("xx", text(seed, 100), None) for seed in range(30)] + [
        ("yy", make_accented_text(seed), None) for seed in range(30)
    ]
    cases += [
        ("xx", make_accented_text(1), "chars_per_token"),
        ("xx", f"{text(2, 100)} 🦊 🐙 ᚠ ꙮ 𓀀 ⵣ ᓺ", "byte_fallback_share"),
        *[("xx", low_entropy_text, "token_entropy")] * 90,
        (None, text(3, 3_000), None),
        ("xx", text(4, 49), "too_short"),
        ("xx", f"{text(5, 26)} {text(5, 26)} {text(6, 51)}", "repetitive"),
    ]
    rows = [
        {"doc_id": doc_id, "lang": lang, "text": doc_text}
        for doc_id, (lang, doc_text, _) in enumerate(cases)
    ]
    results = collect_dicts(evaluate_documents(documents(spark, rows)), "doc_id")
    assert [(row["reason"], row["kept"]) for row in results] == [
        (reason, not reason) for *_, reason in cases
    ]


def test_filters_edge_case_rows_by_text(spark):
    half_repeated = f"{text(1, 25)} {text(1, 25)} {text(2, 50)}"
    long_text = text(3, 100_000)
    rows = [
        (1, half_repeated),
        (1, half_repeated),
        (1, "short"),
        (2, None),
        (3, ""),
        (None, long_text),
        (None, "short"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    filtered_df = filter_documents(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert collect_tuples(filtered_df, "doc_id", "text") == [
        (1, half_repeated),
        (1, half_repeated),
        (None, long_text),
    ]
