"""Tests for token attribution against offsets from Hugging Face `tokenizers` with the same vocabulary."""

import os

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quotemill.llm.token_counts import (
    ATTRIBUTION_RULES,
    SectionLayout,
    attribute_tokens,
    layout_from_columns,
    layout_from_paragraphs,
)
from quotemill.llm.vocabularies import load_vocabulary
from tests.helpers import make_df, collect_dicts, collect_tuples
from tests.llm.samples import documents, text, with_conflicting_columns


@pytest.fixture(scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_50k.json"])
def vocabulary(request):
    return load_vocabulary(request.param)


@pytest.fixture(scope="module")
def spans_of():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    tokenizer.encode_special_tokens = True
    tokenizer.post_processor = None
    return lambda doc_text: tokenizer.encode(doc_text, add_special_tokens=False).offsets


def compute_section_share(rule: str, token: range, section: range) -> float:
    positions_by_rule = {
        "first": token[:1],
        "last": token[-1:],
        "middle": [token[(len(token) - 1) // 2]],
        "proportional": token,
    }
    return sum(position in section for position in positions_by_rule[rule]) / len(
        positions_by_rule[rule]
    )


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_attributes_tokens_to_columns_by_rule(spark, vocabulary, spans_of, rule):
    rows = [
        ("inter", "natio", "nal law"),
        ("naïve 日本", "語 😀 ", "end"),
        (None, "<|endoftext|>", ""),
        (None,) * 3,
    ]
    df = make_df(
        spark,
        "id int, a string, b string, c string",
        [(row_id, *row) for row_id, row in enumerate(rows)],
    )
    results = collect_dicts(
        attribute_tokens(
            df, layout_from_columns("abc", separator=""), vocabulary, rule
        ),
        "id",
    )
    assert [row["n_crossing"] for row in results] == [1, 1, 0, 0]
    for row, values in zip(results, rows):
        full_text = "".join(value or "" for value in values)
        tokens = [range(*span) for span in spans_of(full_text)]
        assert (row["n_tokens"], row["unattributed_tokens"]) == (len(tokens), 0)
        for section, name, value in zip(row["sections"], "abc", values, strict=True):
            span = range(section["start"], section["stop"])
            assert (section["name"], full_text[span.start : span.stop]) == (
                name,
                value or "",
            )
            assert section["tokens"] == pytest.approx(
                sum(compute_section_share(rule, token, span) for token in tokens)
            )


def test_paragraph_tokens_sum_to_total_for_edge_case_and_long_texts(
    spark, vocabulary, spans_of
):
    long_text = "\n".join(text(seed, 20) for seed in range(2_000))
    rows = [
        (0, None),
        (1, ""),
        (2, "Title\n\n\nBody\n"),
        (2, "Title\n\n\nBody\n"),
        (None, long_text),
    ]
    results = collect_dicts(
        attribute_tokens(
            with_conflicting_columns(documents(spark, rows)),
            layout_from_paragraphs(),
            vocabulary,
        ),
        "doc_id",
    )
    assert [section["name"] for section in results[2]["sections"]] == ["lead"] + [
        "body"
    ] * 4
    for row, (_, doc_text) in zip(results, rows, strict=True):
        assert (
            sum(section["tokens"] for section in row["sections"])
            == row["n_tokens"]
            == len(spans_of(doc_text or ""))
        )
        assert row["tokens"] == "extra"


@pytest.mark.parametrize(
    ("file_name", "parts", "expected", "n_crossing"),
    [
        ("piece_bpe_32k.model", ("\N{FLAMINGO}", " the ho", "use"), [5, 1.5, 0.5], 1),
        ("word_bpe_49k.json", ("The  ", "  old ho", "use  "), [1, 1.4, 0.6], 1),
        ("word_bpe_49k.json", (" ", "\n", " "), [0, 0, 0], 0),
    ],
    ids=["byte fallback", "dropped spaces", "only spaces"],
)
def test_handles_token_spans_with_gaps_or_overlaps(
    spark, file_name, parts, expected, n_crossing
):
    df = make_df(
        spark,
        "id int, a string, b string, c string",
        [(0, *parts), (1, None, "", None), (2, *parts)],
    )
    counts_df = attribute_tokens(
        df.coalesce(1),
        layout_from_columns("abc", ""),
        load_vocabulary(file_name),
        "proportional",
    )
    actual = collect_tuples(
        counts_df, "id", "n_tokens", "n_crossing", "unattributed_tokens"
    )
    assert actual == [
        (0, sum(expected), n_crossing, 0),
        (1, 0, 0, 0),
        (2, sum(expected), n_crossing, 0),
    ]
    section_tokens = [
        section["tokens"]
        for row in collect_dicts(counts_df, "id")
        for section in row["sections"]
    ]
    assert section_tokens == pytest.approx([*expected, 0, 0, 0, *expected])


def test_tiktoken_and_json_vocabularies_encode_words_identically():
    tiktoken_vocab, json_vocab = (
        load_vocabulary(f"byte_bpe_50k.{suffix}") for suffix in ("tiktoken", "json")
    )
    words = ["naïve", "日本語", "<|endoftext|>", "plain"]
    assert json_vocab.encode_words(words) == tiktoken_vocab.encode_words(words)
    tokens = tiktoken_vocab.encode_words(words).flatten().to_numpy()
    assert tiktoken_vocab.is_byte_fallback[tokens].any()
    assert (
        json_vocab.is_byte_fallback[tokens].tolist()
        == tiktoken_vocab.is_byte_fallback[tokens].tolist()
    )


def test_tokens_outside_all_sections_are_unattributed(spark, vocabulary):
    sections_by_row = [
        None,
        [],
        [{"name": "x", "length": None}, None, {"name": "y", "length": 3}],
    ]
    schema = "id int, body string, parts array<struct<name: string, length: int>>"
    df = make_df(
        spark,
        schema,
        [
            (row_id, "one two three", sections)
            for row_id, sections in enumerate(sections_by_row)
        ],
    )
    results = collect_dicts(
        attribute_tokens(df, SectionLayout(F.col("body"), F.col("parts")), vocabulary),
        "id",
    )
    assert [row["unattributed_tokens"] for row in results] == [3, 3, 2]
