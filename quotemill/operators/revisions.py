"""Build the version history of each bar from the provider's revisions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.operators.joins import salted_join
from quotemill.schemas import BAR_KEY, VALUE_COLUMNS
from quotemill.session import checkpoint

SLICE_ROWS = 250_000

_SLICE_KEY = (*BAR_KEY, "slice")


def track_versions(quotes: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Build an SCD Type 2 history of each bar, with versions valid from `from_seq` to `to_seq`.

    A version is a run of consecutive deliveries with equal values. A polled bar can have any number of
    deliveries, so bars with more than `slice_rows` are split into slices of that many `seq` values.
    Runs are found per slice in parallel, then merged across slice boundaries.
    """
    deliveries = quotes.select(
        *BAR_KEY, "seq", F.struct(*VALUE_COLUMNS).alias("numbers")
    )
    hot_keys = checkpoint(
        quotes.groupBy(*BAR_KEY).count().filter(F.col("count") > slice_rows)
    )
    if hot_keys.isEmpty():
        versions = _find_runs(deliveries, BAR_KEY)
    else:
        slice_number = F.when(
            F.col("count").isNotNull(), F.floor(F.col("seq") / slice_rows)
        )
        sliced = salted_join(deliveries, hot_keys, BAR_KEY, "seq", "left").withColumn(
            "slice", slice_number
        )
        runs = checkpoint(_find_runs(sliced, _SLICE_KEY))
        merged_runs = _merge_slice_runs(runs.filter(F.col("slice").isNotNull()))
        versions = runs.filter(F.col("slice").isNull()).unionByName(merged_runs)
    delivery_count = (F.col("to_row") - F.col("from_row")).alias("deliveries")
    return versions.select(
        *BAR_KEY, "version", "from_seq", "to_seq", delivery_count, "numbers.*"
    )


def _find_runs(deliveries: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Find runs of consecutive equal values per key. Each covers the 0-based row range [`from_row`, `to_row`)."""
    seq_window = Window.partitionBy(*keys).orderBy("seq")
    unbounded_window = seq_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    flagged = deliveries.withColumns(
        {
            "from_row": F.row_number().over(seq_window).cast("bigint") - 1,
            "rows": F.count("*").over(unbounded_window),
            "repeats": F.col("numbers").eqNullSafe(F.lag("numbers").over(seq_window)),
        }
    )
    return flagged.filter("not repeats").select(
        *keys,
        F.row_number().over(seq_window).cast("bigint").alias("version"),
        F.col("seq").alias("from_seq"),
        F.lead("seq").over(seq_window).alias("to_seq"),
        "from_row",
        F.coalesce(F.lead("from_row").over(seq_window), "rows").alias("to_row"),
        "numbers",
    )


def _merge_slice_runs(runs: DataFrame) -> DataFrame:
    """Merge per-slice runs into per-bar runs. Cross-slice windows read only one summary row per slice."""
    is_first = F.col("version") == 1
    is_last = F.col("to_seq").isNull()
    slice_summaries = runs.groupBy(*_SLICE_KEY).agg(
        F.count("*").alias("runs"),
        F.max("to_row").alias("rows"),
        F.min_by(F.struct("from_seq", "to_seq", "to_row", "numbers"), "version").alias(
            "first"
        ),
        F.max_by("numbers", "version").alias("last_numbers"),
    )
    bar_window = Window.partitionBy(*BAR_KEY)
    cumulative_window = bar_window.orderBy("slice").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    later_slices_window = bar_window.orderBy(F.desc("slice")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    first_run = F.col("first")
    is_continuation = F.col("continues")
    rows_before = F.col("rows_before")
    # A slice's first new version starts at its first run, or at its second if the first continues the previous slice.
    version_start = F.when(
        ~is_continuation,
        F.struct(first_run["from_seq"].alias("seq"), rows_before.alias("row")),
    ).when(
        F.col("runs") > 1,
        F.struct(
            first_run["to_seq"].alias("seq"),
            (rows_before + first_run["to_row"]).alias("row"),
        ),
    )
    slice_context = slice_summaries.withColumns(
        {
            "continues": first_run["numbers"].eqNullSafe(
                F.lag("last_numbers").over(bar_window.orderBy("slice"))
            ),
            "rows_before": F.sum("rows").over(cumulative_window) - F.col("rows"),
        }
    ).select(
        *_SLICE_KEY,
        is_continuation,
        rows_before,
        (
            F.sum(F.col("runs") - is_continuation.cast("int")).over(cumulative_window)
            - F.col("runs")
        ).alias("version_shift"),
        F.min(version_start).over(later_slices_window).alias("next"),
        F.sum("rows").over(bar_window).alias("bar_rows"),
    )
    to_row = F.when(is_last, F.coalesce("next.row", "bar_rows")).otherwise(
        rows_before + F.col("to_row")
    )
    bar_level_columns = {
        "version": F.col("version") + F.col("version_shift"),
        "to_seq": F.coalesce("to_seq", "next.seq"),
        "from_row": rows_before + F.col("from_row"),
        "to_row": to_row,
    }
    new_version_runs = runs.join(slice_context, list(_SLICE_KEY)).filter(
        ~(is_first & is_continuation)
    )
    return new_version_runs.withColumns(bar_level_columns).select(runs.columns)
