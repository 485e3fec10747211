"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes a session, the previous stage's output and the data directory. Its result is written to
Parquet before the next stage starts, so losing an executor never recomputes more than part of one stage.
Edge cases are handled as each stage's operator documents, and columns outside the `documents` schema pass through.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm.corpus import read_corpus_table
from quotemill.llm.decontamination import decontaminate
from quotemill.llm.jaccard_join import drop_near_duplicates
from quotemill.llm.line_dedup import dedup_lines
from quotemill.llm.mixing import Mixture, assign_cyclic_weights
from quotemill.llm.quality_rules import filter_documents
from quotemill.session import unique_run_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or tokenization outliers. Null and empty texts count as short."""
    return filter_documents(docs)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur in three or more documents and update `n_chars`. All rows are kept, even if empty."""
    count_columns = {"n_lines", "n_dropped"}.difference(docs.columns)
    return (
        dedup_lines(docs)
        .drop(*count_columns)
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% Jaccard similarity on five-word shingles).

    Rows with a null id or empty text are kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a `benchmark` item, either verbatim or with different numbers and names."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled document copy, with its `epoch` and `position`. Texts without words are excluded."""
    return Mixture(docs, assign_cyclic_weights(docs)).documents()


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_shared_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages over `documents` and return the training mix.

    Each stage writes to a subdirectory of `output_dir` named after the stage. `output_dir` defaults to a new
    directory under the shared directory.
    """
    run_dir = output_dir or unique_run_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{run_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{run_dir}/{name}")
    return docs
