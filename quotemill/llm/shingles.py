"""Build each document's set of word shingles in a consistent corpus-wide order, rarest first."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.batches import (
    CHUNK_BYTES,
    WordBatch,
    to_list_array,
    offsets,
    count_pairs,
    hash_spans,
)
from quotemill.llm.corpus import whole_text
from quotemill.llm.shards import Shards, unpack_corpus_counts

# Number of low bits in a shingle id that hold its hash. The higher bits hold its frequency bucket.
_HASH_BITS = 57


class _ShardShingleSets(NamedTuple):
    """A shard's distinct `doc_ids` and shingle `hashes`, with membership as (`owners`, `shingles`) index pairs."""

    doc_ids: np.ndarray
    hashes: np.ndarray
    owners: np.ndarray
    shingles: np.ndarray


def build_ordered_shingles(
    documents: DataFrame, width: int, percent: int, shard_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return each non-null `doc_id` with its shingle set `size` and the `shingles` that may occur in other documents.

    Shingles are encoded as integer ids that sort rarest first. The list is empty if it would cover less
    than `percent` of the set, because no other document could then reach that similarity threshold.
    """

    def count_local(shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        sets = _build_shard_sets(shard, width)
        return sets.hashes, np.bincount(sets.shingles)

    def sort_shingles(shard: pa.Table, corpus_counts: pa.Table) -> pa.Table:
        sets = _build_shard_sets(shard, width)
        doc_freqs = unpack_corpus_counts(corpus_counts)
        n_docs = len(sets.doc_ids)
        is_shared = doc_freqs[sets.shingles] > 1
        sizes = np.bincount(sets.owners, minlength=n_docs)
        can_match = (
            100 * np.bincount(sets.owners[is_shared], minlength=n_docs)
            >= percent * sizes
        )
        keep_mask = is_shared & can_match[sets.owners]
        doc_indices = sets.owners[keep_mask]
        shingle_indices = sets.shingles[keep_mask]
        freq_buckets = (2 * np.log2(doc_freqs[shingle_indices])).astype(np.int64)
        shingle_ids = freq_buckets << _HASH_BITS | (
            sets.hashes[shingle_indices] >> 64 - _HASH_BITS
        ).astype(np.int64)
        sorted_ids = to_list_array(
            np.bincount(doc_indices, minlength=n_docs),
            shingle_ids[np.lexsort((shingle_ids, doc_indices))],
        )
        return pa.table({"doc_id": sets.doc_ids, "size": sizes, "shingles": sorted_ids})

    texts = documents.filter(F.isnotnull("doc_id")).select(
        F.col("doc_id").cast("long"), whole_text().alias("text")
    )
    shards = Shards(texts, F.xxhash64("doc_id"), shard_bytes)
    corpus_counts = shards.count_fingerprints(count_local)
    return shards.map_with(
        corpus_counts,
        sort_shingles,
        "doc_id bigint, size bigint, shingles array<bigint>",
    )


def _build_shard_sets(shard: pa.Table, width: int) -> _ShardShingleSets:
    doc_ids, row_to_doc = np.unique(shard["doc_id"].to_numpy(), return_inverse=True)
    words = WordBatch(pc.ascii_lower(shard["text"].combine_chunks()))
    window_starts = words.window_starts(width)
    bounds = offsets(words.counts)
    short_texts = np.flatnonzero((words.counts > 0) & (words.counts < width))
    starts = np.concatenate([window_starts, bounds[short_texts]])
    stops = np.concatenate([window_starts + width, bounds[short_texts + 1]])
    hashes, shingle_indices = np.unique(
        hash_spans(words.hashes(), starts, stops), return_inverse=True
    )
    doc_indices, shingle_indices, _ = count_pairs(
        row_to_doc[words.texts[starts]], shingle_indices
    )
    return _ShardShingleSets(doc_ids, hashes, doc_indices, shingle_indices)
