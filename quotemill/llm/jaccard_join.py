"""Exact Jaccard similarity self-join on documents' word shingles, using prefix filtering and tries.

Identical sets are deduplicated and represented by their lowest id. Two distinct sets can be similar only if
their prefixes (their rarest shingles) overlap. To co-locate near-duplicates, each set is assigned a leader:
the most typical set whose prefix overlaps its own. Each leader's sets are partitioned into blocks of bounded
size, each block is indexed as one trie, and a set probes only the blocks that match its prefix.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.batches import CHUNK_BYTES
from quotemill.llm.set_trie import SetTrie
from quotemill.llm.shingles import build_ordered_shingles
from quotemill.operators.components import connected_components
from quotemill.operators.joins import salted_join, bloom_prefilter
from quotemill.operators.ordering import first_per_key
from quotemill.session import checkpoint

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 80
SHINGLES_PER_BLOCK = 250_000

# Per-set overhead added to the shingle count when sizing blocks, to bound the number of small sets per block.
_SET_WEIGHT = 250


class JaccardJoin:
    """Link documents whose sets of `width`-word shingles have a Jaccard similarity of at least `percent`%.

    Words are compared with ASCII letters lowercased. A text shorter than `width` words is a single shingle.
    A null text or one without words has an empty set and no links. The threshold is inclusive. Rows with the
    same id form one document with the union of their shingles, and rows with a null id are excluded.
    """

    def __init__(
        self,
        documents: DataFrame,
        width: int = SHINGLE_WORDS,
        percent: int = MIN_SIMILARITY_PERCENT,
        shingles_per_block: int = SHINGLES_PER_BLOCK,
        shard_bytes: int = CHUNK_BYTES,
    ):
        if width < 1 or not 0 < percent <= 100:
            raise ValueError(
                "Shingles need at least one word, and the percentage must lie between 1 and 100"
            )
        self._percent = percent
        self._block_shingles = shingles_per_block
        self._profiles = profiles = checkpoint(
            build_ordered_shingles(documents, width, percent, shard_bytes)
        )
        hash_cols = [
            F.xxhash64(F.lit(col_name), "shingles").alias(col_name)
            for col_name in ("high", "low")
        ]
        is_unique = F.size("shingles") < F.greatest("size", F.lit(1))
        with_signatures = profiles.withColumn(
            "signature",
            F.struct(*hash_cols, F.when(is_unique, F.col("doc_id")).alias("own")),
        )
        self._documents = with_signatures.select(
            "doc_id", F.col("size").alias("n_shingles"), "signature"
        )
        self._sets = checkpoint(self._distinct_sets(with_signatures))
        self._postings = checkpoint(self._shared_prefixes())
        self._blocks = checkpoint(self._deal_into_blocks())

    def members(self) -> DataFrame:
        """Return each `doc_id` with its `n_shingles` and `representative`, the lowest id with the same non-empty set."""
        return self._per_document(
            self._sets.select("signature", F.col("id").alias("representative"))
        )

    def links(self) -> DataFrame:
        """Return all similar pairs of representatives (`doc_id` < `other_id`) with their `overlap` and `jaccard`."""
        percent = self._percent

        def find_pairs(indexed: pa.Table, probes: pa.Table) -> pa.Table:
            return _find_similar_pairs(
                _read_shingle_sets(indexed), _read_shingle_sets(probes), percent
            )

        schema = "doc_id bigint, other_id bigint, overlap bigint, jaccard double"
        return self._search(*self._all_visits(), find_pairs, schema)

    def link_counts(self) -> DataFrame:
        """Return each `doc_id` with `n_links`, the number of other similar documents, including exact duplicates.

        Links are counted within the tasks that find them, without materialising the pairs.
        """
        percent = self._percent

        def count_links(indexed: pa.Table, probes: pa.Table) -> pa.Table:
            return _count_matches(indexed, probes, percent)

        copy_counts = self._sets.select("id", "copies")
        indexed, probes = (side.join(copy_counts, "id") for side in self._all_visits())
        partial_counts = self._search(
            indexed, probes, count_links, "id bigint, copies bigint"
        )
        counts = (
            partial_counts.union(copy_counts)
            .groupBy("id")
            .agg((F.sum("copies") - 1).alias("n_links"))
        )
        return self._per_document(
            self._sets.join(counts, "id").select("signature", "n_links"), F.lit(0)
        )

    def components(self) -> DataFrame:
        """Return each `doc_id` with its `n_shingles` and `component_id`, the lowest id in its connected component.

        Sets that are already connected are not compared. Components are first computed within each block,
        and only sets in different local components are then compared across blocks. The cost of a cluster
        of near-duplicates therefore scales with its size rather than its number of links.
        """
        percent = self._percent

        def connect_within(block: pa.Table) -> pa.Table:
            return _connect_within_block(block, percent)

        def connect_across(indexed: pa.Table, probes: pa.Table) -> pa.Table:
            return _connect_across_blocks(
                _read_shingle_sets(indexed), _read_shingle_sets(probes), percent
            )

        blocks = self._with_shingles(
            self._blocks.withColumn("label", F.col("id"))
        ).groupBy("block")
        block_labels = blocks.applyInArrow(
            connect_within,
            "id bigint, block array<bigint>, is_led boolean, label bigint",
        )
        local_components = checkpoint(
            block_labels.select(
                "id", "block", _component_key(F.col("is_led"), F.col("label"))
            )
        )
        is_cross_block = F.col("block") != F.col("home")
        cross_block_edges = self._search(
            *self._visits(local_components, is_cross_block),
            connect_across,
            "label bigint, other bigint",
        )
        labels = local_components.select("id", F.col("group.label").alias("node"))
        leader_edges = (
            local_components.filter("group.is_led")
            .groupBy("group.label")
            .agg(F.min("id"))
        )
        merged = salted_join(
            labels,
            connected_components(cross_block_edges.union(leader_edges)),
            ["node"],
            "id",
            "left",
        )
        component = F.coalesce("component", "node", "id").alias("component_id")
        return self._per_document(
            self._sets.join(merged, "id", "left").select("signature", component)
        )

    def _per_document(
        self, set_results: DataFrame, default: Column | str = "doc_id"
    ) -> DataFrame:
        """Join the last column of `set_results` to each set's documents. Unlinkable documents get `default`."""
        result_col = set_results.columns[-1]
        joined = salted_join(
            self._documents, set_results, ["signature"], "doc_id", "left"
        )
        return joined.select(
            "doc_id", "n_shingles", F.coalesce(result_col, default).alias(result_col)
        )

    def _distinct_sets(self, with_signatures: DataFrame) -> DataFrame:
        """Deduplicate the shingle sets and compute each one's `prefix`.

        A similar set can miss at most (100 - percent)% of a set's shingles, so it must contain a prefix shingle.
        """
        n_listed = F.size("shingles")
        min_overlap = F.ceil(F.col("size") * self._percent / 100).cast("int")
        prefix = F.slice("shingles", 1, n_listed - min_overlap + 1)
        grouped = with_signatures.filter(n_listed > 0).groupBy(
            "signature", "size", n_listed.alias("listed"), prefix.alias("prefix")
        )
        return grouped.agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"))

    def _shared_prefixes(self) -> DataFrame:
        """Build an inverted index with one row per set and prefix `shingle` that is also in another set's prefix.

        `leader` is the most typical set with that prefix shingle. `reach` is the positional filter bound:
        the maximum size of a similar set if this is the first shingle the two share.
        """
        remaining = (F.col("listed") - F.col("position")).cast("long")
        max_match_size = F.floor(
            remaining * (100 + self._percent) / self._percent
        ) - F.col("size")
        leader_rank = F.struct(
            (F.col("listed") - F.col("size")).alias("own"),
            F.col("prefix")[0].alias("rarest"),
            "id",
        )
        sets = self._sets.withColumn("typicality", leader_rank)
        postings = sets.select("*", F.posexplode("prefix").alias("position", "shingle"))
        leaders = postings.groupBy("shingle").agg(
            F.count("*").alias("sets"), F.max("typicality").alias("leader")
        )
        entries = postings.select(
            "id", "size", "listed", "shingle", max_match_size.alias("reach")
        )
        return salted_join(
            entries, leaders.filter("sets > 1").drop("sets"), ["shingle"], "id"
        )

    def _deal_into_blocks(self) -> DataFrame:
        """Assign each set a `block`. A leader of several blocks is replicated to each (`is_guest`) to connect them."""
        assignments = self._postings.groupBy("id", "listed").agg(
            F.max("leader")["id"].alias("leader")
        )
        bucketed, leader_buckets = self._in_turns(checkpoint(assignments), "leader")
        block = F.array("leader", "turn").alias("block")
        replicas = leader_buckets.filter("turns > 1").select(
            F.col("leader").alias("id"), block, F.lit(True).alias("is_guest")
        )
        return bucketed.select("id", block, F.lit(False).alias("is_guest")).union(
            replicas
        )

    def _in_turns(self, sets: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Hash-partition each key's sets into block-sized buckets.

        Returns the sets with their bucket id (`turn`), and one row per key and bucket.
        """
        n_buckets = F.ceil(F.sum(F.col("listed") + _SET_WEIGHT) / self._block_shingles)
        bucket_counts = sets.groupBy(key).agg(n_buckets.alias("turns"))
        joined = salted_join(
            sets, bucket_counts.filter("turns > 1"), [key], "id", "left"
        )
        bucket = F.pmod(F.xxhash64(F.lit(key), "id"), F.coalesce("turns", F.lit(1)))
        all_buckets = F.explode(F.sequence(F.lit(0), F.col("turns") - 1))
        return joined.withColumn("turn", bucket), bucket_counts.withColumn(
            "turn", all_buckets
        )

    def _all_visits(self) -> tuple[DataFrame, DataFrame]:
        singletons = self._blocks.filter(~F.col("is_guest")).select(
            "id", "block", _component_key(F.lit(False), F.col("id"))
        )
        return self._visits(singletons, F.lit(True))

    def _visits(
        self, local_components: DataFrame, predicate: Column
    ) -> tuple[DataFrame, DataFrame]:
        """Return the indexed sets and a bounded batch of probe sets for each `block` and bucket (`turn`).

        A set probes the blocks where a set with a higher `group` and a compatible size shares one of its
        prefix shingles. A shingle's highest group does not probe and is never compared with itself.
        """
        postings = checkpoint(
            self._postings.drop("leader").join(local_components, "id")
        )
        group_bounds = postings.groupBy("shingle").agg(
            F.max("group").alias("highest"), F.min("group").alias("lowest")
        )
        cross_group_shingles = group_bounds.filter("highest != lowest").drop("lowest")
        postings = checkpoint(
            salted_join(postings, cross_group_shingles, ["shingle"], "id")
        )
        block_stats = postings.groupBy("shingle", "block").agg(
            F.max("group").alias("host"),
            F.min("size").alias("smallest"),
            F.max("reach").alias("longest_reach"),
        )
        probe_postings = postings.filter("group < highest").withColumnRenamed(
            "block", "home"
        )
        candidates = (
            salted_join(probe_postings, block_stats, ["shingle"], "id")
            .filter(
                predicate
                & F.expr("group < host and smallest <= reach and size <= longest_reach")
            )
            .select("block", "id", "listed", "group.label")
            .distinct()
        )
        probes, buckets = self._in_turns(checkpoint(candidates), "block")
        columns = ["block", "turn", "id", "label"]
        indexed = local_components.select("id", "block", "group.label").join(
            buckets, "block"
        )
        return checkpoint(indexed.select(columns)), checkpoint(probes.select(columns))

    def _search(
        self, indexed: DataFrame, probes: DataFrame, search_fn: Callable, schema: str
    ) -> DataFrame:
        indexed, probes = (
            self._with_shingles(side).groupBy("block", "turn")
            for side in (indexed, probes)
        )
        return indexed.cogroup(probes).applyInArrow(search_fn, schema)

    def _with_shingles(self, sets: DataFrame) -> DataFrame:
        """Add each set's `size` and `shingles`. Columns are re-aliased so that two results can be cogrouped."""
        joined = sets.join(
            bloom_prefilter(
                self._profiles.withColumnRenamed("doc_id", "id"), sets, "id"
            ),
            "id",
        )
        return joined.toDF(*joined.columns)


def drop_near_duplicates(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = MIN_SIMILARITY_PERCENT,
) -> DataFrame:
    """Keep the row with the lowest id in each `JaccardJoin` connected component, unchanged.

    If several rows share that id, keep the one whose text sorts last. All rows with a null id are kept.
    """
    canonical_ids = (
        JaccardJoin(documents, width, percent)
        .components()
        .filter("doc_id = component_id")
        .select("doc_id")
    )
    canonical_rows = documents.select("doc_id", F.struct("*").alias("row")).join(
        canonical_ids, "doc_id", "left_semi"
    )
    deduplicated = first_per_key(
        canonical_rows, ["doc_id"], [F.desc("row.text")]
    ).select("row.*")
    return deduplicated.union(documents.filter(F.isnull("doc_id")))


def _component_key(has_leader: Column, label: Column) -> Column:
    """Build the `group` key for sets known to be connected. Groups that may span multiple blocks sort highest."""
    return F.struct(has_leader.alias("is_led"), label.alias("label")).alias("group")


class _ShingleSets(NamedTuple):
    labels: np.ndarray
    sizes: np.ndarray
    shingles: list[np.ndarray]


def _read_shingle_sets(table: pa.Table) -> _ShingleSets:
    return _ShingleSets(
        table["label"].to_numpy(),
        table["size"].to_numpy(),
        list(table["shingles"].to_numpy()),
    )


def _find_similar_pairs(
    indexed: _ShingleSets, probes: _ShingleSets, percent: int
) -> pa.Table:
    matches = SetTrie(indexed.shingles, indexed.sizes).search(
        probes.shingles, probes.sizes, percent
    )
    chunks = [
        np.array([np.full(len(probe_rows), indexed_row), probe_rows, overlaps])
        for indexed_row, probe_rows, overlaps in matches
    ]
    indexed_rows, probe_rows, overlaps = np.hstack(
        [np.empty((3, 0), np.int64), *chunks]
    )
    pairs = {
        "doc_id": probes.labels[probe_rows],
        "other_id": indexed.labels[indexed_rows],
        "overlap": overlaps,
        "jaccard": overlaps
        / (probes.sizes[probe_rows] + indexed.sizes[indexed_rows] - overlaps),
    }
    return pa.table(pairs).filter(pairs["doc_id"] < pairs["other_id"])


def _count_matches(indexed: pa.Table, probes: pa.Table, percent: int) -> pa.Table:
    """For each indexed and probe set, sum the `copies` of the sets it matches in this batch."""
    indexed_sets = _read_shingle_sets(indexed)
    probe_sets = _read_shingle_sets(probes)
    indexed_copies = indexed["copies"].to_numpy()
    probe_copies = probes["copies"].to_numpy()
    indexed_counts = np.zeros_like(indexed_copies)
    probe_counts = np.zeros_like(probe_copies)
    for indexed_row, probe_rows, _ in SetTrie(
        indexed_sets.shingles, indexed_sets.sizes
    ).search(probe_sets.shingles, probe_sets.sizes, percent):
        lower_id_rows = probe_rows[
            probe_sets.labels[probe_rows] < indexed_sets.labels[indexed_row]
        ]
        indexed_counts[indexed_row] += probe_copies[lower_id_rows].sum()
        probe_counts[lower_id_rows] += indexed_copies[indexed_row]
    return pa.table(
        {
            "id": np.append(indexed_sets.labels, probe_sets.labels),
            "copies": np.append(indexed_counts, probe_counts),
        }
    )


def _merge_component_labels(
    indexed: _ShingleSets, probes: _ShingleSets, percent: int
) -> np.ndarray:
    """Return the lowest label in each set's connected component, for the indexed sets followed by the probes."""
    labels = np.concatenate([indexed.labels, probes.labels])
    trie = SetTrie(indexed.shingles, indexed.sizes)
    for indexed_row, probe_rows, _ in trie.search(
        probes.shingles, probes.sizes, percent, labels
    ):
        linked_labels = np.append(
            labels[len(indexed.labels) + probe_rows], labels[indexed_row]
        )
        labels[np.isin(labels, linked_labels)] = linked_labels.min()
    return labels


def _connect_within_block(block: pa.Table, percent: int) -> pa.Table:
    """Label each set with the replicated leader's id if connected to it, otherwise with its component's lowest id."""
    sets = _read_shingle_sets(block)
    is_replica = block["is_guest"].to_numpy()
    labels = _merge_component_labels(sets, sets, percent)[: len(block)]
    has_leader = np.isin(labels, labels[is_replica])
    labels[has_leader] = sets.labels[is_replica]
    return pa.table(
        {
            "id": block["id"],
            "block": block["block"],
            "is_led": has_leader,
            "label": labels,
        }
    ).filter(~is_replica)


def _connect_across_blocks(
    indexed: _ShingleSets, probes: _ShingleSets, percent: int
) -> pa.Table:
    old_labels = np.concatenate([indexed.labels, probes.labels])
    new_labels = _merge_component_labels(indexed, probes, percent)
    return pa.table({"label": old_labels, "other": new_labels}).filter(
        old_labels != new_labels
    )
