"""Tests for source mixing against hand-computed targets and a pure Python fair queue."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from quotemill.llm.mixing import Mixture, assign_cyclic_weights
from tests.helpers import make_df, collect_dicts, collect_tuples
from tests.llm.samples import documents, with_conflicting_columns


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = [{"source": name} for name in ("é", "a10", None, "a2", "B", "a2")]
    expected = [("B", 5.0), ("a10", 2.0), ("a2", 1.0), ("é", 5.0), (None, 2.0)]
    assert (
        collect_tuples(
            assign_cyclic_weights(documents(spark, sources)), "source", "weight"
        )
        == expected
    )


def test_mixture_matches_fair_queue_truncated_at_budget(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    sizes_by_source = {"a": [5, 15] * 10, "b": [4, 16] * 40, None: [10] * 100}
    rows = [
        {"source": source, "text": "w " * size}
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    docs_df = documents(
        spark,
        [
            row | {"doc_id": doc_id}
            for doc_id, row in enumerate(rng.sample(rows, len(rows)))
        ],
    )
    mixture = Mixture(docs_df, assign_cyclic_weights(docs_df))
    shares = collect_dicts(mixture.shares(), "doc_id")

    # Of the 3,000-word budget, "a" is capped at 400. Two thirds of the remainder would exceed the cap for "b" too.
    targets = {"a": 400, "b": 1_600, None: 1_000}
    assert {row["source"]: row["target"] for row in shares} == pytest.approx(targets)
    sort_keys_df = docs_df.select(
        "doc_id", "text", F.explode(F.lit([0, 1])).alias("epoch")
    )
    sort_keys_df = sort_keys_df.withColumn(
        "lot", F.xxhash64(F.lit(0), "epoch", "doc_id", F.xxhash64("text"))
    )
    cumulative_sizes, queue = Counter(), []
    for epoch, _, doc_id in collect_tuples(sort_keys_df, "epoch", "lot", "doc_id"):
        source, size = shares[doc_id]["source"], shares[doc_id]["size"]
        cumulative_sizes[source] += size
        queue.append(
            (
                cumulative_sizes[source] / targets[source],
                source or "",
                doc_id,
                epoch,
                size,
            )
        )
    queue.sort()
    end_offsets = accumulate(size for *_, size in queue)
    expected = [
        (end - size, doc_id, epoch)
        for (*_, doc_id, epoch, size), end in zip(queue, end_offsets)
        if end <= 3_000
    ]
    assert (
        collect_tuples(mixture.documents(), "position", "doc_id", "epoch") == expected
    )
    sample_counts = Counter(doc_id for _, doc_id, _ in expected)
    assert [row["taken"] for row in shares] == [
        sample_counts[row["doc_id"]] * row["size"] for row in shares
    ]
    assert {
        source: sum(row["taken"] for row in shares if row["source"] == source)
        for source in targets
    } == targets


def test_handles_edge_case_rows_and_weights(spark, no_broadcasts):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, "a", "z"),
        (2, "a", None),
        (3, "b", "w " * 100_000),
        (4, "c", "v"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [dict(zip(("doc_id", "source", "text"), row)) for row in rows])
    )
    weights_df = make_df(
        spark,
        "source string, weight double",
        [("a", 1.0), ("a", 0.0), ("b", float("nan")), ("d", 1.0)],
    )
    mixture = Mixture(docs_df, weights_df)
    assert collect_tuples(
        mixture.shares(), "doc_id", "size", "source_size", "target", "taken"
    ) == [
        (1, 2, 5, 10.0, 4),
        (1, 2, 5, 10.0, 4),
        (2, 0, 5, 10.0, 0),
        (3, 100_000, 100_000, 0.0, 0),
        (4, 1, 1, 0.0, 0),
        (None, 1, 5, 10.0, 2),
    ]
    assert Counter(collect_tuples(mixture.documents(), "text", "origin")) == {
        ("x y", "extra"): 4,
        ("z", "extra"): 2,
    }
