"""Tests for contamination detection and removal, using synthetic benchmark questions."""

import random

import pytest

from quotemill.llm.corpus import CORPUS_SCHEMAS
from quotemill.llm.decontamination import (
    build_contamination_report,
    decontaminate,
    find_contamination,
)
from tests.helpers import make_df, collect_dicts, collect_tuples
from tests.llm.samples import documents, generate_words, text, with_conflicting_columns

QUESTION_TEMPLATE = "{0} walks {4} with {1} and then {2} runs {5} while {3} waits. How far does {0} go without {3}?"
QUESTION = QUESTION_TEMPLATE.format("Anna", "Bob", "Anna", "Bob", "12 km", "3 km")
ARITHMETIC_TEXT = "12 + 34 + 56 + 78 + 90 + 11 + 22 + 33 + 44 + 55 + 66 + 77 + 88 + 99"
GERMAN_TEXT = "Die große Straße ist heiß. Weiß man das bloß?"


def make_benchmark_df(spark, items):
    return make_df(spark, CORPUS_SCHEMAS["benchmark"], items)


def test_flags_only_copies_and_consistent_variants(spark):
    cases = [
        (f"{text(1, 30)} {QUESTION} {text(2, 30)}", [1], False),
        (QUESTION.upper().replace(" ", "!! "), [1], False),
        (GERMAN_TEXT.upper(), [4], False),
        (
            QUESTION_TEMPLATE.format(
                "Eve", "Tom", "Eve", "Tom", "1,500.5 meters", "7 miles"
            ),
            [1],
            True,
        ),
        (
            QUESTION_TEMPLATE.format("Eve", "Tom", "Max", "Ida", "5 km", "7 km"),
            [],
            False,
        ),
        (f"Compute {ARITHMETIC_TEXT}.", [2], False),
        (" ".join(map(str, range(40))), [], False),
        ("So, which gas do plants absorb?", [3], False),
        (f"Yes it is. {text(3, 50)}", [], False),
        (" ".join(QUESTION.split()[:9]), [], False),
        (f"{text(4, 100_000)} {ARITHMETIC_TEXT}\n{QUESTION}", [1, 2], False),
        (None, [], False),
        ("", [], False),
    ]
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (2, ARITHMETIC_TEXT),
        (3, "which gas do plants absorb"),
        (4, GERMAN_TEXT),
    ]
    items += [(5, "Yes it is."), (6, None), (7, "")]
    report_df = build_contamination_report(
        documents(spark, [case[0] for case in cases]), make_benchmark_df(spark, items)
    )
    actual = [
        (row["contaminated"], row["item_ids"], row["reparameterised"])
        for row in collect_dicts(report_df, "doc_id")
    ]
    assert actual == [
        (bool(item_ids), item_ids, reparameterised)
        for _, item_ids, reparameterised in cases
    ]


def test_copy_detection_is_case_insensitive(spark):
    short_item = "which gas do plants absorb"
    mixed_case = " ".join(
        word.title() if i % 3 else word.lower()
        for i, word in enumerate(QUESTION.split())
    )
    texts = [
        short_item.capitalize(),
        short_item.title(),
        QUESTION.title(),
        mixed_case,
        text(1, 200).title(),
    ]
    matches_df = find_contamination(
        documents(spark, texts),
        make_benchmark_df(spark, [(1, short_item), (2, QUESTION)]),
    )
    actual = collect_tuples(
        matches_df, "doc_id", "item_id", "coverage", "changed_slots"
    )
    assert actual == [(0, 1, 1.0, 0), (1, 1, 1.0, 0), (2, 2, 1.0, 0), (3, 2, 1.0, 0)]


def test_treats_number_words_and_digits_as_slots(spark):
    template = "a baker mixes {0} cups of flour with {1} eggs and bakes {2} cakes from the {3} eggs"
    consistent = [("Five", 9, "twelve", 9), (3, 2, 4, 2)]
    at_threshold = ("six", 7, 8, "nine")
    inconsistent = ("six", "six", 7, 7)
    non_numeric = ("tender", 2, "tent", 2)
    texts = [
        template.format(*slot_values)
        for slot_values in (*consistent, at_threshold, inconsistent, non_numeric)
    ]
    matches_df = find_contamination(
        documents(spark, texts),
        make_benchmark_df(spark, [(1, template.format("three", "two", 4, "two"))]),
    )
    assert collect_tuples(matches_df, "doc_id", "coverage", "changed_slots") == [
        (0, 1.0, 4),
        (1, 1.0, 3),
        (2, 1.0, 4),
    ]


def test_detects_variant_with_changed_name_and_pronouns(spark):
    template = "{0} sold 48 clips to {2} friends. {1} kept what they gave {3} and hid {2} coins. What does {4} own?"
    item = template.format("Nora", "She", "her", "her", "she")
    texts = [
        template.format("Omar", "He", "his", "him", "he"),
        template.format("Acme", "It", "its", "them", "it"),
    ]
    matches_df = find_contamination(
        documents(spark, texts), make_benchmark_df(spark, [(1, item)])
    )
    assert collect_tuples(matches_df, "doc_id", "coverage", "changed_slots") == [
        (0, 1.0, 6)
    ]


def test_slots_match_multiword_names_and_numbers(spark):
    multiword_variant = QUESTION_TEMPLATE.format(
        "Mary Ann",
        "Jean-Luc Roy",
        "Mary Ann",
        "Roy",
        "twenty-five miles",
        "2 hundred feet",
    )
    inconsistent_variant = QUESTION_TEMPLATE.format(
        "Mary Ann", "Jean-Luc Roy", "Li Wei", "Ida May", "twenty five km", "3 km"
    )
    texts = [
        QUESTION,
        multiword_variant,
        f"Exercise {multiword_variant}",
        inconsistent_variant,
    ]
    matches_df = find_contamination(
        documents(spark, texts),
        make_benchmark_df(spark, [(1, QUESTION), (2, multiword_variant)]),
    )
    actual = collect_tuples(
        matches_df, "doc_id", "item_id", "coverage", "changed_slots"
    )
    expected_changes = {
        (0, 1): 0,
        (0, 2): 10,
        (1, 1): 10,
        (1, 2): 0,
        (2, 1): 10,
        (2, 2): 0,
    }
    assert actual == [
        (*pair, 1.0, changed_slots) for pair, changed_slots in expected_changes.items()
    ]


def test_detects_copy_with_multiword_values_despite_case_or_punctuation_changes(spark):
    item = QUESTION_TEMPLATE.format(
        "Mary Ann",
        "Her Uncle Bob",
        "Mary Ann",
        "Bob",
        "twenty-five miles",
        "two hundred feet",
    )
    long_text = f"{text(1, 50_000).title()} {item.title()} {'one ' * 50_000}"
    texts = [
        item.lower(),
        item.upper(),
        item.replace(" ", ", "),
        item.replace("-", "\n"),
        long_text,
    ]
    matches_df = find_contamination(
        documents(spark, texts), make_benchmark_df(spark, [(1, item)])
    )
    assert collect_tuples(matches_df, "doc_id", "coverage", "changed_slots") == [
        (doc_id, 1.0, 0) for doc_id in range(5)
    ]


@pytest.mark.parametrize(("tail", "tail_leaks"), [(12, False), (13, True), (15, True)])
def test_unrelated_multiword_name_does_not_affect_detection(spark, tail, tail_leaks):
    template = "{0} pays a fee to {1} and then {2} sends a gift to {3} " + text(1, tail)
    consistent = template.format("Eve", "Tom", "Tom", "Eve")
    inconsistent = template.format("Eve", "Tom", "Max", "Ida")
    texts = [
        consistent,
        inconsistent,
        f"From New York City: {consistent}",
        f"From New York City: {inconsistent}",
    ]
    matches_df = find_contamination(
        documents(spark, texts),
        make_benchmark_df(spark, [(1, template.format("Ann", "Bob", "Bob", "Ann"))]),
    )
    tail_matches = [(doc_id, tail / (14 + tail), 0) for doc_id in (1, 3) if tail_leaks]
    assert collect_tuples(matches_df, "doc_id", "coverage", "changed_slots") == sorted(
        [(0, 1.0, 4), (2, 1.0, 4), *tail_matches]
    )


def test_detects_quoted_sentence_regardless_of_next_word(spark):
    long_sentence = f"The {text(1, 16)}."
    short_sentence = f"The {text(2, 9)}."
    items = [
        (1, f"{long_sentence} Then {text(3, 22)}."),
        (2, f"{short_sentence} Then stop."),
    ]
    texts = [
        f"{quote} {word} {text(4, 20)}."
        for quote in (long_sentence, short_sentence)
        for word in ("The", "the")
    ]
    matches_df = find_contamination(
        documents(spark, texts), make_benchmark_df(spark, items)
    )
    actual = collect_tuples(
        matches_df, "doc_id", "item_id", "coverage", "changed_slots"
    )
    assert actual == [
        (0, 1, 17 / 40, 0),
        (1, 1, 17 / 40, 0),
        (2, 2, 10 / 12, 0),
        (3, 2, 10 / 12, 0),
    ]


def test_detects_sentence_with_changed_number_regardless_of_next_word(spark):
    template = f"The {text(1, 7)} {{}} {text(2, 8)}."
    texts = [f"{template.format(9)} {word} {text(4, 20)}." for word in ("The", "the")]
    matches_df = find_contamination(
        documents(spark, texts),
        make_benchmark_df(spark, [(1, f"{template.format(5)} Then {text(3, 22)}.")]),
    )
    assert collect_tuples(matches_df, "doc_id", "coverage", "changed_slots") == [
        (0, 17 / 40, 1),
        (1, 17 / 40, 1),
    ]


def test_detects_copy_between_conflicting_numbers(spark):
    template = f"{{0}} {text(1, 6)} 40 {text(2, 6)} {{1}} {text(3, 5)} {{2}}"
    matches_df = find_contamination(
        documents(spark, [template.format(1, 2, 3)]),
        make_benchmark_df(spark, [(1, template.format(7, 7, 7))]),
    )
    assert collect_tuples(matches_df, "doc_id", "coverage", "changed_slots") == [
        (0, 13 / 21, 0)
    ]


def test_detects_copy_starting_with_unit_with_or_without_preceding_number(spark):
    first_passage = text(1, 12)
    second_passage = text(2, 12)
    items = [
        (1, f"{text(3, 20)} 5 miles {first_passage}"),
        (2, f"{text(4, 20)} many miles {second_passage}"),
    ]
    texts = [
        f"some miles {first_passage}",
        f"9 miles {second_passage}",
        f"some yards {first_passage}",
        f"9 yards {second_passage}",
    ]
    matches_df = find_contamination(
        documents(spark, texts), make_benchmark_df(spark, items)
    )
    assert collect_tuples(
        matches_df, "doc_id", "item_id", "coverage", "changed_slots"
    ) == [(0, 1, 13 / 34, 0), (1, 2, 13 / 34, 0)]


def test_coverage_matches_brute_force_window_search(spark, no_broadcasts):
    rng = random.Random(1)
    items = [generate_words(seed, rng.randint(8, 30)) for seed in range(6)]
    texts = []
    for seed in range(40):
        item = rng.choice(items)
        excerpts = [
            item[(start := rng.randrange(8)) : start + rng.randint(6, 14)]
            for _ in range(2)
        ]
        texts.append(" ".join([*excerpts[0], text(100 + seed, 3), *excerpts[1]]))
    expected = []
    for doc_id, doc_text in enumerate(texts):
        for item_id, item in enumerate(items):
            spans = [
                (a, b) for a in range(len(item)) for b in range(a + 8, len(item) + 1)
            ]
            matched_spans = [
                range(a, b)
                for a, b in spans
                if f" {' '.join(item[a:b])} " in f" {doc_text} "
            ]
            coverage = len(set().union(*matched_spans)) / len(item)
            if max(map(len, matched_spans), default=0) >= 13 or coverage >= 0.7:
                expected.append((doc_id, item_id, coverage))
    matches_df = find_contamination(
        documents(spark, texts),
        make_benchmark_df(spark, list(enumerate(map(" ".join, items)))),
    )
    assert (
        5 < len(expected) < 35
        and collect_tuples(matches_df, "doc_id", "item_id", "coverage") == expected
    )


def test_filters_rows_by_text_despite_duplicate_or_null_ids(spark):
    rows = [
        (1, QUESTION),
        (1, "clean"),
        (None, QUESTION),
        (None, "clean"),
        (2, None),
        (2, None),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    cleaned_df = decontaminate(
        docs_df, with_conflicting_columns(make_benchmark_df(spark, [(None, QUESTION)]))
    )
    assert cleaned_df.columns == docs_df.columns
    assert collect_tuples(cleaned_df, "doc_id", "text") == [
        (1, "clean"),
        (2, None),
        (2, None),
        (None, "clean"),
    ]
    assert decontaminate(docs_df, make_benchmark_df(spark, [])).count() == len(rows)
