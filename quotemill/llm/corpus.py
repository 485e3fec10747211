"""Corpus table schemas, text column expressions, and helpers for joining results back to documents."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.operators.joins import broadcast_if_small
from quotemill.session import checkpoint
from quotemill.sources.tables import table_path

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

# ASCII whitespace. A word is a run of any other characters.
WHITESPACE = " \t\n\v\f\r"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(CORPUS_SCHEMAS[name]).parquet(table_path(data_dir, name))


def whole_text(name: str = "text") -> Column:
    """Return a text column with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return F.coalesce(F.make_valid_utf8(name), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, letters.upper(), letters)
    )


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace."""
    return F.regexp_count(text, F.lit(f"[^{WHITESPACE}]+")).cast("long")


def normalise_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space and trim the result."""
    return F.trim(
        F.regexp_replace(text, f"[{WHITESPACE}]{{2,}}|[{WHITESPACE.lstrip(' ')}]", " ")
    )


def columns_except(df: DataFrame, excluded: Collection[str]) -> list[Column]:
    """Return the columns whose lowercased names are not in `excluded`, quoted to allow special characters."""
    return [
        F.col(f"`{name.replace('`', '``')}`")
        for name in df.columns
        if name.lower() not in excluded
    ]


def text_hash() -> Column:
    """Hash `text`. Combined with `doc_id`, the hash distinguishes rows with null or duplicate ids."""
    return F.xxhash64("text").alias("text_hash")


def join_document_results(
    documents: DataFrame, results: DataFrame, how: str = "left"
) -> tuple[DataFrame, str]:
    """Join `results` to `documents` on `doc_id` and `text_hash`, as a single struct column.

    Returns the joined DataFrame and the struct column's name, which never collides with an existing
    column. Small results are broadcast to avoid shuffling the document text.
    """
    result_col = "_" * max(map(len, documents.columns)) + "finding"
    result_structs = broadcast_if_small(checkpoint(results)).select(
        F.struct("*").alias(result_col)
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col(result_col).doc_id) & (
        text_hash() == F.col(result_col).text_hash
    )
    return documents.join(result_structs, join_condition, how), result_col


def exclude_documents(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join `documents` against `rejected` on `doc_id` and `text_hash`."""
    return join_document_results(
        documents, rejected.select("doc_id", "text_hash"), "left_anti"
    )[0]
