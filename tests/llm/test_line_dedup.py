"""Tests for cross-document line deduplication against hand-computed results."""

from quotemill.llm.line_dedup import dedup_lines
from tests.helpers import collect_column, collect_tuples
from tests.llm.samples import documents, with_conflicting_columns

FOOTER = "All rights reserved by nobody"


def test_line_shared_by_three_documents_is_kept_only_in_last(spark):
    texts = [
        f"one\n{FOOTER}\nend",
        f" {FOOTER.upper()}\t\r\ntwo\n",
        f"{FOOTER}\n{FOOTER}",
        None,
        "",
    ]
    assert collect_tuples(
        dedup_lines(documents(spark, texts)), "doc_id", "text", "n_lines", "n_dropped"
    ) == [
        (0, "one\nend", 3, 1),
        (1, "two\n", 3, 1),
        (2, f"{FOOTER}\n{FOOTER}", 2, 0),
        (3, "", 1, 0),
        (4, "", 1, 0),
    ]


def test_thresholds_count_code_points_and_documents(spark):
    short_line = "😀" * 19
    long_line = "😀" * 20
    accented_line = "école " * 5
    texts = [f"{short_line}\n{long_line}\n{accented_line}"] * 2 + [
        f"{short_line}\n{long_line}\n{accented_line.upper()}"
    ]
    texts += [f"{FOOTER}\n{FOOTER}"] * 2
    assert collect_column(
        dedup_lines(documents(spark, texts)), "n_dropped", "doc_id"
    ) == [1, 1, 0, 0, 0]


def test_handles_duplicate_ids_null_ids_and_conflicting_columns(spark, no_broadcasts):
    other_line = "Another line that is long enough"
    rows = [
        (1, FOOTER),
        (1, FOOTER),
        (1, f"own\n{FOOTER}"),
        (None, FOOTER),
        (2, FOOTER),
        *[(3, other_line)] * 3,
    ]
    deduped_df = dedup_lines(with_conflicting_columns(documents(spark, rows)))
    expected = [
        (1, "", 1),
        (1, "", 1),
        (1, "own", 1),
        (2, FOOTER, 0),
        *[(3, other_line, 0)] * 3,
        (None, "", 1),
    ]
    assert collect_tuples(deduped_df, "doc_id", "text", "n_dropped") == expected
    assert set(collect_tuples(deduped_df, "line", "text_hash", "finding")) == {
        ("extra",) * 3
    }


def test_deduplicates_very_long_text_in_linear_time(spark):
    lines = [FOOTER if i % 2 else str(i) for i in range(200_000)]
    deduped_df = dedup_lines(documents(spark, ["\n".join(lines), FOOTER, FOOTER]))
    assert collect_tuples(deduped_df, "doc_id", "text", "n_dropped")[0] == (
        0,
        "\n".join(lines[::2]),
        100_000,
    )
