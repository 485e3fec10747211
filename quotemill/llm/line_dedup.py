"""Deduplicate boilerplate lines across documents, such as menus, footers and licence notices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.corpus import (
    WHITESPACE,
    ascii_lower,
    text_hash,
    whole_text,
    join_document_results,
)
from quotemill.operators.joins import salted_join
from quotemill.session import checkpoint

MIN_DOCUMENTS = 3
MIN_LINE_LENGTH = 20

# The two halves of a line's 128-bit hash.
_LINE_HASH_COLUMNS = ("high", "low")


def dedup_lines(
    documents: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    min_length: int = MIN_LINE_LENGTH,
) -> DataFrame:
    """Remove cross-document duplicate lines from `text`, adding `n_lines` (the original count) and `n_dropped`.

    Lines are split on line feeds and compared after trimming ASCII whitespace and lowercasing ASCII
    letters. A line of at least `min_length` characters that appears in at least `min_documents` documents
    is kept only in the one with the largest `doc_id`, which retains all its occurrences.

    A null or empty text counts as one empty line and is returned empty, as is a text with all lines removed.
    Rows with the same id count as one document, but each produces an output row. Null ids sort lowest.
    """
    lines = checkpoint(_hash_lines(documents, min_length))
    duplicate_lines = (
        lines.select(*_LINE_HASH_COLUMNS, "doc_id")
        .distinct()
        .groupBy(*_LINE_HASH_COLUMNS)
        .agg(F.count("*").alias("holders"), F.max("doc_id").alias("keeper"))
        .filter(F.col("holders") >= min_documents)
        .drop("holders")
    )
    positions_to_drop = (
        salted_join(lines, duplicate_lines, _LINE_HASH_COLUMNS, "doc_id")
        .filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set("position").alias("positions"))
    )
    return _rebuild_text(*join_document_results(documents, positions_to_drop))


def _hash_lines(documents: DataFrame, min_length: int) -> DataFrame:
    lines = F.posexplode(F.split(whole_text(), "\n")).alias("position", "line")
    return (
        documents.select("doc_id", text_hash(), "text")
        .select("doc_id", "text_hash", lines)
        .withColumn("line", F.btrim("line", F.lit(WHITESPACE)))
        .filter(F.length("line") >= min_length)
        .withColumn("line", ascii_lower(F.col("line")))
        .withColumns(
            {
                col_name: F.xxhash64(F.lit(col_name), "line")
                for col_name in _LINE_HASH_COLUMNS
            }
        )
        .drop("line")
    )


def _rebuild_text(df: DataFrame, result_col: str) -> DataFrame:
    """Rebuild `text` without the dropped lines. The split is a separate step so it is not repeated per kept line."""
    result_struct = F.col(result_col)
    positions_to_drop = F.coalesce(result_struct.positions, F.array()).alias(
        "positions"
    )
    with_lines = df.withColumn(
        result_col,
        F.struct(F.split(whole_text(), "\n").alias("lines"), positions_to_drop),
    )
    positions_to_keep = F.array_except(
        F.sequence(F.lit(0), F.size(result_struct.lines) - 1), result_struct.positions
    )
    output_cols = {
        "text": F.array_join(
            F.transform(
                positions_to_keep, lambda position: result_struct.lines[position]
            ),
            "\n",
        ),
        "n_lines": F.size(result_struct.lines).cast("long"),
        "n_dropped": F.size(result_struct.positions).cast("long"),
    }
    return with_lines.withColumns(output_cols).drop(result_col)
