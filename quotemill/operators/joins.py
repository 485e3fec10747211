"""Join types that Spark lacks, and helpers for joining on skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from quotemill.session import checkpoint

HOT_KEY_THRESHOLD = 256
ROWS_PER_SALT = 32
MAX_HOT_KEYS = 2**16
MAX_LISTED_VALUES = 256
BLOCK_ROWS = 1024
BLOOM_FILTER_WORDS = 2**21


def can_broadcast(df: DataFrame) -> bool:
    """Return whether `df` fits the session's broadcast threshold, based on its data rather than plan statistics."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    row_bytes = sum(
        (
            _estimate_value_bytes(df[index], field.dataType)
            for index, field in enumerate(df.schema)
        ),
        F.lit(0),
    )
    return threshold >= 0 and (df.agg(F.sum(row_bytes)).first()[0] or 0) <= threshold


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` fits the threshold. Measuring its size costs an extra scan."""
    return F.broadcast(df) if can_broadcast(df) else df


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType | MapType | StructType):
        value = F.to_json(value)
    elif not isinstance(data_type, StringType | BinaryType):
        return F.lit(8)
    return 8 + F.coalesce(F.octet_length(value), F.lit(0))


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join that tolerates skewed keys in `df`. Each side is computed once.

    A small `lookup` is broadcast; a large one falls back to `skew_join`.
    """
    lookup = checkpoint(lookup)
    if can_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(keys), how)
    return skew_join(checkpoint(df), lookup, keys, salt_by, how)


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join, salting the hot keys of `df` with a hash of `salt_by`.

    The number of salts scales with each key's row count, and only lookup rows for hot keys are
    replicated. `df` is read twice.
    """
    frequent_keys = df.groupBy(*keys).count().filter(F.col("count") > HOT_KEY_THRESHOLD)
    hot_keys = frequent_keys.orderBy(F.desc("count"), *keys).limit(MAX_HOT_KEYS)
    salt_counts = F.broadcast(
        hot_keys.select(*keys, F.ceil(F.col("count") / ROWS_PER_SALT).alias("salts"))
    )
    num_salts = F.coalesce("salts", F.lit(1))

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.join(salt_counts, list(keys), "left")
            .withColumn("salt", salt)
            .drop("salts")
        )

    salted_lookup = with_salt(lookup, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return (
        with_salt(df, F.pmod(F.xxhash64(salt_by), num_salts))
        .join(salted_lookup, [*keys, "salt"], how)
        .drop("salt")
    )


def collect_distinct_values(
    df: DataFrame, col_name: str, limit: int = MAX_LISTED_VALUES
) -> list | None:
    """Collect a column's distinct non-null values for predicate pushdown, or None if there are more than `limit`."""
    values = [row[0] for row in df.select(col_name).dropna().distinct().take(limit + 1)]
    return sorted(values) if len(values) <= limit else None


def bloom_prefilter(
    df: DataFrame, filter_keys: DataFrame, key: str, words: int = BLOOM_FILTER_WORDS
) -> DataFrame:
    """Keep rows whose `key` is in `filter_keys`, plus a few false positives, to prune a join's input without shuffling it.

    The Bloom filter is a table of at most `words` rows, which bounds the broadcast size regardless of the key count.
    """
    word_index = F.pmod(F.xxhash64(key), words).alias("word")
    bit_mask = F.expr(f"shiftleft(1L, pmod(hash(`{key}`), 64))")
    bloom_filter = filter_keys.groupBy(word_index).agg(F.bit_or(bit_mask).alias("bits"))
    joined = df.select("*", word_index).join(F.broadcast(bloom_filter), "word")
    return joined.filter(bit_mask.bitwiseAND(F.col("bits")) != 0).select(df.columns)


def asof_join(
    df: DataFrame, series: DataFrame, on: str, forward: bool = False
) -> DataFrame:
    """Join each row to its ticker's latest `series` row whose `on` date is the same or earlier.

    With `forward`, match the earliest row on the same date or later. Unmatched rows get nulls. The sides are
    unioned and sorted to avoid a range join. `series` must have at most one row per ticker and date.
    """
    value_cols = [name for name in series.columns if name not in ("ticker", on)]
    points = series.select("ticker", on, F.struct(*value_cols).alias("point"))
    asof_window = (
        Window.partitionBy("ticker")
        .orderBy(F.desc(on) if forward else F.asc(on), F.isnull("point"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.unionByName(points, allowMissingColumns=True)
        .withColumn("match", F.last("point", ignorenulls=True).over(asof_window))
        .filter(F.isnull("point"))
        .select(*df.columns, "match.*")
    )


def generate_candidate_pairs(
    members: DataFrame,
    bucket_cols: Sequence[str],
    id_col: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Pair members that share the blocking key `bucket_cols`, as structs `a` and `b` where `a` has the lower ID.

    Large buckets are split into blocks of about `block_rows` rows. Each pair of blocks has its own join
    key, so no task processes a whole large bucket. `members` is read more than once.
    """
    member = F.struct(
        *(name for name in members.columns if name not in bucket_cols)
    ).alias("member")
    large_buckets = checkpoint(
        members.groupBy(*bucket_cols).count().filter(F.col("count") > block_rows)
    )
    if large_buckets.isEmpty():
        join_keys = [*bucket_cols]
        keyed_members = members.select(*bucket_cols, member)
    else:
        num_blocks = F.coalesce(F.ceil(F.col("count") / block_rows), F.lit(1))
        block_id = F.pmod(F.xxhash64(id_col), num_blocks)
        other_block_id = F.explode(F.sequence(F.lit(0), num_blocks - 1))
        members_with_counts = salted_join(
            members, large_buckets, bucket_cols, id_col, "left"
        )
        join_keys = [*bucket_cols, "block_a", "block_b"]
        keyed_members = members_with_counts.select(
            *bucket_cols, member, block_id.alias("own"), other_block_id.alias("other")
        )
    left = keyed_members.withColumnsRenamed(
        {"member": "a", "own": "block_a", "other": "block_b"}
    )
    right = keyed_members.withColumnsRenamed(
        {"member": "b", "own": "block_b", "other": "block_a"}
    )
    return (
        left.join(right, join_keys)
        .filter(F.col("a")[id_col] < F.col("b")[id_col])
        .select(*bucket_cols, "a", "b")
    )
