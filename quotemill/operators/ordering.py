"""Row selection and numbering that avoid sending a hot key or the whole table to a single task."""

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.session import checkpoint


def keep_latest(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Deduplicate by `keys`, keeping the entire row (including nulls) with the highest `order_col`.

    `order_col` values must be unique. Aggregating reduces duplicates before the shuffle, and using
    one buffer per column lets Spark keep a hash aggregate for numeric columns.
    """
    latest_values = [
        F.max_by(name, order_col).alias(name)
        for name in df.columns
        if name not in (*keys, order_col)
    ]
    return (
        df.groupBy(*keys)
        .agg(F.max(order_col).alias(order_col), *latest_values)
        .select(df.columns)
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first `n` rows per key in `order_by` order, with their 1-based row number in `place`.

    Spark also applies the limit within each map task, so a hot key sends few rows to the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row per key in `order_by` order."""
    return top_n_per_key(df, keys, order_by, 1).drop("place")


def with_global_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    weight: str | None = None,
) -> DataFrame:
    """Add a global row number: 1 plus the count, or the total `weight`, of the preceding rows.

    `order_by` must define a total order. Range partitions are numbered in parallel, then offset by the
    sizes of the preceding partitions. Only those sizes, one per partition, are collected and broadcast.
    """
    row_weight = F.col(weight) if weight else F.lit(1)
    partitioned = checkpoint(
        df.repartitionByRange(*order_by).withColumn("range", F.spark_partition_id())
    )
    partition_sizes = dict(
        sorted(partitioned.groupBy("range").agg(F.sum(row_weight)).collect())
    )
    offsets = {
        "range": pa.array(list(partition_sizes), pa.int32()),
        "range_start": pa.array(
            list(accumulate(partition_sizes.values(), initial=1))[:-1], pa.int64()
        ),
    }
    preceding_window = (
        Window.partitionBy("range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    row_number = F.col("range_start") + F.coalesce(
        F.sum(row_weight).over(preceding_window), F.lit(0)
    )
    with_offsets = partitioned.join(
        F.broadcast(df.sparkSession.createDataFrame(pa.table(offsets))), "range"
    )
    return with_offsets.select(*df.columns, row_number.alias(output_col))
