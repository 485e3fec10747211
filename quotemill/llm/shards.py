"""Partition a corpus into shards of bounded size and count fingerprints across them.

Fingerprints for every word position are larger than the texts, so they are never shuffled one per row.
Each shard pre-aggregates its fingerprints and emits one array per hash bucket. A bucket therefore
receives a fingerprint at most once per shard, however frequent it is.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.batches import CHUNK_BYTES, to_list_array

MAX_SHARD_BYTES = 64 << 20

_BYTES_PER_ROW = 64
# A shard should have at least this much text per bucket, or the arrays that it sends are nearly empty.
_BYTES_PER_MESSAGE = 100


class Shards:
    """Rows with non-null `text`, partitioned by a hash `key` into shards of about `shard_bytes`.

    Passes within one query reuse a single shuffle of the texts. The number of fingerprint buckets equals the
    number of shards. To avoid nearly empty arrays on very large corpora, shard size grows with the square
    root of corpus size, up to `MAX_SHARD_BYTES`. A task needs about 40 times its shard's size in memory.
    """

    def __init__(self, rows: DataFrame, key: Column, shard_bytes: int = CHUNK_BYTES):
        total_bytes = (
            rows.agg(F.sum(F.octet_length("text") + _BYTES_PER_ROW)).first()[0] or 0
        )
        target_bytes = max(
            shard_bytes,
            min(math.isqrt(_BYTES_PER_MESSAGE * total_bytes), MAX_SHARD_BYTES),
        )
        self.count = max(
            math.ceil(total_bytes / target_bytes),
            rows.sparkSession.sparkContext.defaultParallelism,
        )
        self._shards = rows.withColumn("shard", F.pmod(key, F.lit(self.count))).groupBy(
            "shard"
        )

    def map(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply `func` to each shard. Row order within a shard may differ between passes."""
        return self._shards.applyInArrow(func, schema)

    def map_with(
        self,
        messages: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema,
    ) -> DataFrame:
        """Cogroup the shards with `messages` on `shard` and apply `func` to each pair."""
        return self._shards.cogroup(messages.groupBy("shard")).applyInArrow(
            func, schema
        )

    def count_fingerprints(
        self, count_local: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]
    ) -> DataFrame:
        """Return messages with the corpus-wide counts of each shard's fingerprints; see `unpack_corpus_counts`.

        `count_local` returns a shard's distinct 64-bit fingerprints in ascending order, and their counts.
        Only 32 bits are compared within a bucket. Counts are consistent across shards and never too low,
        but about one in ten thousand is inflated by a hash collision.
        """
        bucket_count = self.count

        def build_requests(shard: pa.Table) -> pa.Table:
            fingerprints, counts = count_local(shard)
            low_bits = fingerprints.astype(np.uint32).view(np.int32)
            requests = pack_messages(
                "bucket",
                assign_buckets(fingerprints, bucket_count),
                checks=low_bits,
                counts=counts.astype("i4"),
            )
            return with_source_shard(requests, shard)

        def aggregate_counts(requests: pa.Table) -> pa.Table:
            _, inverse = np.unique(
                flatten_list_column(requests, "checks"), return_inverse=True
            )
            totals = (
                np.bincount(inverse, flatten_list_column(requests, "counts"))
                .clip(max=2**31 - 1)
                .astype(np.int32)
            )
            sizes = pc.list_value_length(requests["checks"]).to_numpy()
            return requests.select(["shard", "bucket"]).append_column(
                "counts", to_list_array(sizes, totals[inverse])
            )

        requests = self.map(
            build_requests,
            "bucket bigint, checks array<int>, counts array<int>, shard bigint",
        )
        return requests.groupBy("bucket").applyInArrow(
            aggregate_counts, "shard bigint, bucket bigint, counts array<int>"
        )


def unpack_corpus_counts(responses: pa.Table) -> np.ndarray:
    """Unpack a shard's messages from `count_fingerprints` into one count per fingerprint, in request order."""
    return flatten_list_column(responses.sort_by("bucket"), "counts")


def assign_buckets(fingerprints: np.ndarray, bucket_count: int) -> np.ndarray:
    """Assign each 64-bit fingerprint to one of `bucket_count` equal ranges using its upper 32 bits."""
    return ((fingerprints >> 32) * np.uint64(bucket_count) >> 32).astype(np.int64)


def pack_messages(
    key_column: str, destinations: np.ndarray, **values: np.ndarray
) -> pa.Table:
    """Return one row per distinct destination (in `key_column`), grouping each array in `values` into a list column."""
    order = np.argsort(destinations, kind="stable")
    keys, sizes = np.unique(destinations, return_counts=True)
    return pa.table(
        {key_column: keys}
        | {
            column: to_list_array(sizes, array[order])
            for column, array in values.items()
        }
    )


def flatten_list_column(rows: pa.Table, column: str) -> np.ndarray:
    """Flatten a list column into a single NumPy array."""
    return rows[column].combine_chunks().flatten().to_numpy()


def with_source_shard(messages: pa.Table, shard: pa.Table) -> pa.Table:
    """Add the sender's `shard` number to its messages."""
    return messages.append_column("shard", pa.repeat(shard["shard"][0], len(messages)))


def get_source_shards(messages: pa.Table, column: str) -> np.ndarray:
    """Return the source `shard` of each element of a list column, aligned with `flatten_list_column`."""
    return np.repeat(
        messages["shard"].to_numpy(), pc.list_value_length(messages[column]).to_numpy()
    )
