"""Select labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.corpus import whole_text


def is_held_out(folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a decimal string, modulo `folds`, is `fold`. Null ids are in no fold."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold,
        F.lit(False),
    )


def clean_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one binary `label` per `doc_id`, dropping null ids, non-binary values and ids with conflicting labels."""
    return (
        labels.filter(F.isnotnull("doc_id") & F.col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(label_col).alias("label"))
        .filter(F.col("label").isin(0, 1))
    )


def sample_deterministically(df: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Return up to `max_rows` rows in a reproducible pseudorandom order."""
    return df.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(max_rows)


def join_sample_texts(documents: DataFrame, sample: DataFrame) -> DataFrame:
    """Join `text` to a bounded sample of (`doc_id`, `label`). If an id has several texts, use the one that sorts last."""
    texts = documents.select("doc_id", whole_text().alias("text")).join(
        F.broadcast(sample), "doc_id"
    )
    return texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
