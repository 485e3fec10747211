"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source queues its shuffled documents once per epoch. A document's virtual finish time is
(cumulative source size) / (source target), so all sources reach their targets together. Sorting by
finish time preserves the target proportions in every contiguous range of the mix, not just overall.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.corpus import (
    text_hash,
    whole_text,
    join_document_results,
    word_count,
)
from quotemill.operators.joins import salted_join
from quotemill.operators.ordering import with_global_row_number
from quotemill.session import checkpoint

WEIGHT_CYCLE = (5.0, 2.0, 1.0)
BUDGET_RATIO = 1.5
MAX_EPOCHS = 2

_ENTRY_KEYS = ("origin", "doc_id", "text_hash")


def assign_cyclic_weights(
    documents: DataFrame, cycle: Sequence[float] = WEIGHT_CYCLE
) -> DataFrame:
    """Assign each `source` a `weight` by repeating `cycle` over the sources in code point order, nulls last."""
    ranked = with_global_row_number(
        documents.select("source").distinct(), [F.asc_nulls_last("source")], "place"
    )
    weights = F.lit([float(weight) for weight in cycle])
    return ranked.select(
        "source",
        weights[((F.col("place") - 1) % len(cycle)).cast("int")].alias("weight"),
    )


class Mixture:
    """Sampling plan for a training mix: document selection, repetition and order.

    The budget is `budget_ratio` times the total `size` of all documents (word count by default), split
    across sources by `weights` (`source`, `weight`). Each target is capped at `max_epochs` times the source
    size, and the excess is redistributed by weight. Documents are never split and the budget is never
    exceeded. No text is shuffled until `documents` is called.

    A null source is treated as a regular source. Sources without a positive weight are not sampled, and a
    source listed twice uses the larger weight. Documents of size 0 are skipped. Duplicate rows each count
    and are sampled together. Ties are broken by source, then id; the order is deterministic for a given `seed`.
    """

    def __init__(
        self,
        documents: DataFrame,
        weights: DataFrame,
        budget_ratio: float = BUDGET_RATIO,
        max_epochs: int = MAX_EPOCHS,
        seed: int = 0,
        size: Column | None = None,
    ):
        if max_epochs < 1:
            raise ValueError("max_epochs must be at least 1")
        size = (
            word_count(whole_text())
            if size is None
            else F.greatest(size.cast("long"), F.lit(0))
        )
        doc_sizes = documents.select(
            _null_safe_source_key(), "doc_id", text_hash(), size.alias("size")
        )
        entries = checkpoint(
            doc_sizes.groupBy(*_ENTRY_KEYS).agg(
                F.max("size").alias("size"), F.count("*").alias("rows")
            )
        )
        self._documents = documents
        self._entries = entries.withColumn("load", F.col("size") * F.col("rows"))

        valid_weights = weights.filter(
            (F.col("weight") > 0) & (F.col("weight") < float("inf"))
        )
        source_weights = valid_weights.groupBy(_null_safe_source_key()).agg(
            F.max("weight").cast("double").alias("weight")
        )
        source_sizes = self._entries.groupBy("origin").agg(
            F.sum("load").alias("source_size")
        )
        sources = checkpoint(
            source_sizes.join(source_weights, "origin", "left").fillna({"weight": 0.0})
        )
        self.budget = budget_ratio * (sources.agg(F.sum("source_size")).first()[0] or 0)
        self._targets = _allocate_budget(sources, self.budget, max_epochs)
        self._queue = self._fair_queue(max_epochs, seed)

    def shares(self) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, source `target`, `taken` size, `source` and `copies` per input row."""
        copies = self._queue.groupBy(*_ENTRY_KEYS).agg(F.count("*").alias("copies"))
        entries = self._entries.withColumn("copies", F.lit(0)).unionByName(
            copies, allowMissingColumns=True
        )
        entry_counts = entries.groupBy(*_ENTRY_KEYS).agg(
            *(F.max(name).alias(name) for name in ("size", "rows", "copies"))
        )
        return (
            salted_join(entry_counts, self._targets, ["origin"], "doc_id")
            .withColumn("row", F.explode(F.sequence(F.lit(1), "rows")))
            .withColumn("taken", F.col("size") * F.col("copies"))
            .select(
                "doc_id",
                "size",
                "source_size",
                "target",
                "taken",
                "origin.source",
                "copies",
            )
        )

    def documents(self) -> DataFrame:
        """Return one row per sampled copy, with its zero-based `epoch` and `position` (cumulative size before it)."""
        positions = self._queue.select(*_ENTRY_KEYS, "epoch", "position")
        joined, result_column = join_document_results(
            self._documents, positions, "inner"
        )
        queue_entry = F.col(result_column)
        return (
            joined.filter(F.col("source").eqNullSafe(queue_entry.origin.source))
            .withColumns({"epoch": queue_entry.epoch, "position": queue_entry.position})
            .drop(result_column)
        )

    def _fair_queue(self, max_epochs: int, seed: int) -> DataFrame:
        """Order document copies by virtual finish time and truncate the queue at the budget.

        Both running totals are range-partitioned over a global order, so a large source spans many tasks.
        """
        epochs = F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
        copies = self._entries.filter("load > 0").select(
            *_ENTRY_KEYS, "load", epochs.alias("epoch")
        )
        shuffled = copies.withColumn(
            "lot", F.xxhash64(F.lit(seed), "epoch", "doc_id", "text_hash")
        )
        ordered = with_global_row_number(
            shuffled,
            ["origin", "epoch", "lot", "doc_id", "text_hash"],
            "start",
            weight="load",
        )

        queue_lengths = self._targets.withColumn(
            "length", max_epochs * F.col("source_size")
        )
        source_offsets = with_global_row_number(
            queue_lengths, ["origin"], "head", weight="length"
        ).filter("target > 0")
        cumulative_size = F.col("start") - F.col("head") + F.col("load")
        finish_times = salted_join(
            ordered,
            source_offsets.select("origin", "head", "target"),
            ["origin"],
            "lot",
        ).select(
            *_ENTRY_KEYS,
            "epoch",
            "load",
            (cumulative_size / F.col("target")).alias("finish")
        )
        queue = with_global_row_number(
            checkpoint(finish_times),
            ["finish", *_ENTRY_KEYS, "epoch"],
            "start",
            weight="load",
        )
        position = F.col("start") - 1
        return queue.filter(position + F.col("load") <= self.budget).withColumn(
            "position", position
        )


def _null_safe_source_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join and grouping key."""
    return F.struct("source").alias("origin")


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate targets by water-filling: raise the size per unit weight until uncapped sources use the remaining budget."""
    cap = max_epochs * F.col("source_size")
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = cap <= level * weight
        capped_size, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, weight))
        ).first()
        next_level = (
            (budget - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.select(
                "origin", "source_size", F.least(cap, level * weight).alias("target")
            )
        level = next_level
