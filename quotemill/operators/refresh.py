"""Refresh planning, upserts and reconciliation for price histories."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.dates import utc_date
from quotemill.operators.bars import (
    quotes_to_bars,
    deduplicate_feed_bars,
    get_last_dates,
)
from quotemill.operators.ordering import keep_latest
from quotemill.schemas import BAR_KEY, VALUE_COLUMNS
from quotemill.session import checkpoint

MAX_BROADCAST_TICKERS = 1_000_000


def plan_refresh(companies: DataFrame, states: DataFrame, today: date) -> DataFrame:
    """Determine each company's refresh `mode` from its history's `broken` flag and `last_date`.

    The mode is "failed" for a broken history, "full" if there is no history, "incremental" (from
    `start_date`) if the history ends before today, and "current" otherwise. The plan is materialized
    eagerly, before any history is modified.
    """
    last_date = F.col("last_date")
    mode = (
        F.when(F.col("broken"), "failed")
        .when(last_date.isNull(), "full")
        .when(last_date < today, "incremental")
        .otherwise("current")
    )
    start_date = F.when(mode == "incremental", F.date_add(last_date, 1))
    company_states = companies.join(states, "ticker", "left")
    return checkpoint(
        company_states.select(
            "ticker",
            "ord",
            mode.alias("mode"),
            last_date,
            start_date.alias("start_date"),
        )
    )


def get_stored_states(bars: DataFrame) -> DataFrame:
    """Build the `plan_refresh` states for typed histories, where `broken` is always false."""
    return get_last_dates(bars).withColumn("broken", F.lit(False))


def select_pending_bars(
    feed: DataFrame, plan: DataFrame, max_broadcast_tickers: int = MAX_BROADCAST_TICKERS
) -> DataFrame:
    """Select the feed bars to load: all for a full load, or from `start_date` on for an incremental load.

    A daily run needs only a small fraction of the feed. If the plan fits the broadcast limit, the rest is
    filtered out during the scan. Otherwise the feed is deduplicated into bars first, so that a frequently
    polled ticker cannot skew the join.
    """
    pending_tickers = plan.filter(F.col("mode").isin("full", "incremental")).select(
        "ticker", "start_date"
    )
    is_pending = F.col("start_date").isNull() | (
        F.col("trade_date") >= F.col("start_date")
    )
    if pending_tickers.count() > max_broadcast_tickers:
        return (
            deduplicate_feed_bars(feed)
            .join(pending_tickers, "ticker")
            .filter(is_pending)
            .drop("start_date")
        )
    # No time zone is a full day ahead of UTC, so most rows can be dropped before the costly time zone lookup.
    is_too_old = F.datediff("start_date", utc_date(F.col("bar_ts"))) > 1
    recent_quotes = feed.join(F.broadcast(pending_tickers), "ticker").filter(
        F.col("start_date").isNull() | ~is_too_old
    )
    return keep_latest(
        quotes_to_bars(recent_quotes, "start_date")
        .filter(is_pending)
        .drop("start_date"),
        BAR_KEY,
        "seq",
    )


def upsert_bars(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert `incoming` into `stored`. An incoming bar overwrites every stored value, even with nulls.

    The `origin` column is "inserted", "kept", "unchanged" or "updated".
    """
    old, new = F.col("old"), F.col("new")
    origin = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(_changed_columns() == "", "unchanged")
        .otherwise("updated")
    )
    merged_values = [
        F.when(new.isNull(), old[name]).otherwise(new[name]).alias(name)
        for name in VALUE_COLUMNS
    ]
    return _join_old_and_new(stored, incoming, "full").select(
        *BAR_KEY, *merged_values, origin.alias("origin")
    )


def reconcile_histories(file_bars: DataFrame, store_bars: DataFrame) -> DataFrame:
    """Return the bars that differ between the CSV and typed histories: "file_only", "store_only" or "changed"."""
    file_bar, store_bar = F.col("old"), F.col("new")
    difference = (
        F.when(store_bar.isNull(), "file_only")
        .when(file_bar.isNull(), "store_only")
        .when(_changed_columns() != "", "changed")
    )
    return (
        _join_old_and_new(file_bars, store_bars, "full")
        .filter(difference.isNotNull())
        .select(
            *BAR_KEY,
            difference.alias("difference"),
            file_bar["close"].alias("file_close"),
            store_bar["close"].alias("store_close"),
            file_bar["volume"].alias("file_volume"),
            store_bar["volume"].alias("store_volume"),
        )
    )


def find_missed_corrections(
    stored: DataFrame, feed_bars: DataFrame, last_dates: DataFrame
) -> DataFrame:
    """Find feed bars that are missing or different in the store, up to each ticker's `last_date` in `last_dates`.

    An incremental refresh only requests later dates, so it never picks up these corrections.
    """
    is_missing = F.col("old").isNull()
    return (
        _join_old_and_new(stored, feed_bars, "right")
        .filter(is_missing | (_changed_columns() != ""))
        .select(
            *BAR_KEY,
            F.when(is_missing, "missing").otherwise("changed").alias("kind"),
            F.when(~is_missing, _changed_columns()).alias("changed_columns"),
            "new.seq",
            F.col("old.close").alias("stored_close"),
            F.col("new.close").alias("feed_close"),
        )
        .join(last_dates, "ticker")
        .filter(F.col("trade_date") <= F.col("last_date"))
        .drop("last_date")
    )


def _join_old_and_new(old: DataFrame, new: DataFrame, how: str) -> DataFrame:
    """Join bars on ticker and date into `old` and `new` structs, with null for an unmatched side."""

    def pack_values(bars: DataFrame, side: str) -> DataFrame:
        return bars.select(
            *BAR_KEY,
            F.struct(*(name for name in bars.columns if name not in BAR_KEY)).alias(
                side
            ),
        )

    return pack_values(old, "old").join(pack_values(new, "new"), list(BAR_KEY), how)


def _changed_columns() -> Column:
    """Return the comma-separated names of the value columns that differ between `old` and `new` (null-safe)."""
    old, new = F.col("old"), F.col("new")
    return F.concat_ws(
        ",", *(F.when(~old[name].eqNullSafe(new[name]), name) for name in VALUE_COLUMNS)
    )
