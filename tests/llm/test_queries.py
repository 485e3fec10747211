"""Tests for the built-in reports and the corpus pipeline on the sample corpus and on empty tables."""

import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quotemill.llm import queries, queries_sql
from quotemill.llm.corpus import CORPUS_SCHEMAS, read_corpus_table
from quotemill.sources.tables import table_path
from tests.helpers import (
    make_arrow_table,
    assert_tables_equal,
    get_data_dir,
    plans,
    collect_dicts,
    run_sql,
    collect_tuples,
)
from tests.llm.samples import documents, text, with_conflicting_columns
from tests.llm.test_jaccard_join import (
    find_similar_pairs,
    find_connected_components,
    build_shingle_sets,
)

NATIVE_QUERIES = (
    queries.line_dedup,
    queries.source_mix,
    queries.benchmark_leaks,
    queries.url_verdicts,
)
PYTHON_UDF_QUERIES = (
    queries.token_counts,
    queries.quality_scores,
    queries.near_duplicates,
    queries.toxicity_scores,
    queries.substring_dedup,
    queries.quality_verdicts,
)


def write_tables(data_dir, **rows) -> str:
    for name, schema in CORPUS_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows.get(name, [])),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.line_dedup, queries_sql.LINE_DEDUP_SQL),
        (queries.substring_dedup, queries_sql.SUBSTRING_DEDUP_SQL),
    ],
    ids=["lines", "substrings"],
)
def test_reports_match_reference_sql(spark, query, sql):
    data_dir = get_data_dir("sf0.01")
    assert_tables_equal(query(spark, data_dir), run_sql(sql, data_dir, CORPUS_SCHEMAS))


def test_near_duplicates_match_brute_force(spark):
    data_dir = get_data_dir("sf0.001")
    shingle_sets = build_shingle_sets(
        collect_tuples(
            read_corpus_table(spark, data_dir, "documents"), "doc_id", "text"
        ),
        4,
    )
    actual = collect_tuples(
        queries.near_duplicates(spark, data_dir), "doc_id", "n_shingles", "component_id"
    )
    assert actual == find_connected_components(
        shingle_sets, find_similar_pairs(shingle_sets, 85)
    )


def test_substring_dedup_reuses_one_text_shuffle_across_passes(spark):
    report_df = queries.substring_dedup(spark, get_data_dir("sf0.001"))
    report_df.collect()
    final_plan = plans(report_df).split("Initial Plan")[0]
    assert final_plan.count("FileScan") == 1


@pytest.mark.parametrize(
    ("query", "column", "folds", "fold", "least_f1"),
    [
        (queries.quality_scores, "quality", 3, 1, 0.97),
        (queries.toxicity_scores, "toxic", 5, 0, 0.95),
    ],
)
def test_classifiers_meet_minority_class_f1_on_held_out_documents(
    spark, query, column, folds, fold, least_f1
):
    # About 5% of the documents labelled toxic are garbled and no longer contain an insult.
    data_dir = get_data_dir("sf0.1")
    rows = collect_dicts(
        query(spark, data_dir).join(
            read_corpus_table(spark, data_dir, "labels"), "doc_id"
        )
    )
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % folds == fold)
        for row in rows
    )
    confusion_matrix = Counter(
        (row[column], row["predicted"]) for row in rows if row["held_out"]
    )
    true_positives = min(confusion_matrix[0, 0], confusion_matrix[1, 1])
    errors = confusion_matrix[0, 1] + confusion_matrix[1, 0]
    assert 2 * true_positives / (2 * true_positives + errors) >= least_f1


@pytest.mark.parametrize(
    ("query", "folds", "fold"),
    [(queries.quality_scores, 3, 1), (queries.toxicity_scores, 5, 0)],
)
def test_held_out_labels_are_excluded_from_training(
    spark, tmp_path, query, folds, fold
):
    labels = [
        (doc_id, 1, 1)
        for doc_id in range(40)
        if zlib.crc32(str(doc_id).encode()) % folds == fold
    ]
    docs = [{"doc_id": doc_id, "text": text(doc_id, 9)} for doc_id in range(40)]
    data_dir = write_tables(tmp_path, documents=docs, labels=labels)
    assert set(collect_tuples(query(spark, data_dir), "score", "predicted")) == {
        (0.5, 1)
    }


@pytest.mark.parametrize(
    "query", [*NATIVE_QUERIES, *PYTHON_UDF_QUERIES, corpus_pipeline.run]
)
def test_empty_tables_give_empty_results(spark, tmp_path, query):
    result_df = query(spark, write_tables(tmp_path))
    assert result_df.collect() == [] and result_df.columns[0] in ("doc_id", "page_id")


def simulate_executor_loss(spark) -> None:
    """Discard the shuffle output and cached blocks stored on executors."""
    java_context = spark.sparkContext._jsc
    java_context.sc().env().mapOutputTracker().removeOutputsOnExecutor("driver")
    for cached_rdd in java_context.getPersistentRDDs().values():
        cached_rdd.unpersist(True)


def test_simulated_executor_loss_changes_nondeterministic_results(spark):
    timestamps_df = (
        spark.range(4)
        .select(F.expr("java_method('java.lang.System', 'nanoTime')"))
        .repartition(2)
    )
    before = sorted(timestamps_df.collect())
    assert sorted(timestamps_df.collect()) == before
    simulate_executor_loss(spark)
    assert sorted(timestamps_df.collect()) != before


@pytest.mark.parametrize("query", [*NATIVE_QUERIES, *PYTHON_UDF_QUERIES])
def test_reports_recompute_identically_after_executor_loss(spark, query):
    report_df = query(spark, get_data_dir("sf0.001"))
    before = sorted(map(str, report_df.collect()))
    simulate_executor_loss(spark)
    assert before and sorted(map(str, report_df.collect())) == before


@pytest.mark.parametrize("query", NATIVE_QUERIES)
def test_native_reports_avoid_python_udfs_and_cross_joins(spark, computed, query):
    report_df = query(spark, get_data_dir("sf0.001"))
    assert not report_df.isEmpty()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", plans(*computed, report_df)
    )


def test_every_pipeline_stage_takes_effect_with_edge_case_rows(spark, tmp_path):
    footer, question = text(100, 8), text(101, 20)
    rows = [
        (1, "too short"),
        (2, f"{text(2, 60)}\n{footer}"),
        (3, f"{text(3, 60)}\n{footer}"),
        (4, f"{text(4, 60)}\n{footer}"),
        (5, text(5, 60)),
        (5, text(5, 60)),
        (6, f"{text(5, 60)} again"),
        (7, f"{text(7, 50_000)} {question}"),
        (8, None),
        (9, ""),
        (None, text(10, 60)),
    ]
    data_dir = write_tables(tmp_path, benchmark=[(1, question)])
    docs_df = with_conflicting_columns(documents(spark, rows))
    input_columns, ids_by_stage = docs_df.columns, []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        assert docs_df.columns == input_columns
        ids_by_stage.append([doc_id for doc_id, in collect_tuples(docs_df, "doc_id")])
    assert ids_by_stage[:4] == [
        *[[2, 3, 4, 5, 5, 6, 7, None]] * 2,
        [2, 3, 4, 5, 7, None],
        [2, 3, 4, 5, None],
    ]
    assert set(ids_by_stage[4]) == set(ids_by_stage[3]) and len(ids_by_stage[4]) == 7
    assert set(
        collect_tuples(docs_df.where(F.col("text").contains(footer)), "doc_id")
    ) == {(4,)}
    assert docs_df.where("n_chars is distinct from length(text)").isEmpty()
