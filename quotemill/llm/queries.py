"""Predefined reports over the full corpus. Each takes a SparkSession and the data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm.corpus import read_corpus_table, normalise_whitespace
from quotemill.llm.decontamination import build_contamination_report
from quotemill.llm.jaccard_join import JaccardJoin
from quotemill.llm.labels import is_held_out
from quotemill.llm.line_dedup import dedup_lines
from quotemill.llm.mixing import Mixture, assign_cyclic_weights
from quotemill.llm.quality_model import fit_quality_model, score_quality
from quotemill.llm.quality_rules import evaluate_documents
from quotemill.llm.substring_dedup import RepeatedPassages
from quotemill.llm.token_counts import attribute_tokens, layout_from_paragraphs
from quotemill.llm.toxicity import fit_toxicity_model, score_toxicity
from quotemill.llm.url_filter import UrlRule, infer_content_label, classify_urls
from quotemill.llm.vocabularies import load_vocabulary

TRAINING_VOCABULARY = "byte_bpe_50k.tiktoken"

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of duplicate lines dropped from each document and a hash of the remaining text."""
    deduplicated = dedup_lines(read_corpus_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens, in total and per paragraph."""
    documents = read_corpus_table(spark, data_dir, "documents")
    counts = attribute_tokens(
        documents, layout_from_paragraphs(), load_vocabulary(TRAINING_VOCABULARY)
    )
    return counts.select("doc_id", "n_tokens", "n_crossing", "sections")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report words sampled per document, with source weights cycling 5, 2, 1 and a budget of 1.5x the corpus."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return Mixture(documents, assign_cyclic_weights(documents)).shares()


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is contaminated and which benchmark items it contains."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return build_contamination_report(documents, benchmark)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = is_held_out(folds=3, fold=1)
    scored = score_quality(
        documents, fit_quality_model(documents, labels.filter(~held_out))
    )
    return scored.select(*_prediction_columns(held_out), "weakest_trait")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with at least 85% Jaccard similarity on four-word shingles."""
    return JaccardJoin(
        read_corpus_table(spark, data_dir, "documents"), width=4, percent=85
    ).components()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels from training."""
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = is_held_out(folds=5, fold=0)
    scored = score_toxicity(
        documents, fit_toxicity_model(documents, labels.filter(~held_out))
    )
    return scored.select(*_prediction_columns(held_out), "n_windows", "worst_window")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words removed per document by substring deduplication and a hash of the remaining words."""
    deduplicated = RepeatedPassages(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    ).remove()
    digest = F.sha2(normalise_whitespace(F.col("text")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document passes the quality rules, along with the underlying metrics."""
    return evaluate_documents(read_corpus_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page's URL is allowed. A host's reputation is derived from its pages' visible text."""
    return classify_urls(
        read_corpus_table(spark, data_dir, "pages"), infer_content_label(), URL_RULES
    )


def _prediction_columns(held_out: Column) -> list[Column | str]:
    return [
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    ]
