"""Idempotent incremental loads into persistent tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.functions.rolling import ticker_window, expanding_window
from quotemill.operators.bars import with_trade_date
from quotemill.operators.indicators import (
    TRACKED_LOOKBACK_BARS,
    TRACKED_SCHEMA,
    with_tracked_indicators,
)
from quotemill.operators.joins import collect_distinct_values
from quotemill.operators.ordering import keep_latest
from quotemill.operators.quality import validate_quotes
from quotemill.operators.refresh import (
    select_pending_bars,
    plan_refresh,
    get_stored_states,
)
from quotemill.operators.responses import LINK_SCHEMA, merge_links, extract_links
from quotemill.schemas import BAR_KEY, BAR_SCHEMA
from quotemill.session import checkpoint, spread
from quotemill.sources.versioned import VersionedTable


def validate_feed(
    feed: DataFrame, clean_path: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """Write valid rows to the clean table and invalid rows, with a `reason`, to quarantine. Return both tables."""
    validated = validate_quotes(with_trade_date(feed))
    rows_by_path = {
        clean_path: validated.filter(F.col("reason").isNull()).drop("reason"),
        quarantine_path: validated.filter(F.col("reason").isNotNull()),
    }
    clean, quarantine = (
        VersionedTable(feed.sparkSession, path, rows.schema.toDDL()).replace(rows)
        for path, rows in rows_by_path.items()
    )
    return clean, quarantine


class AppendOnlyHistory:
    """A typed price history that scheduled runs append to. Stored bars are never updated."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(
            spark, path, f"{BAR_SCHEMA}, seq bigint, loaded_on date"
        )

    def read(self) -> DataFrame:
        """Return all bars, each with the `seq` of its source feed row and its load date."""
        return self._table.read()

    def run(self, companies: DataFrame, feed: DataFrame, run_time: datetime) -> None:
        """Append bars after each ticker's last stored date, using the feed as of the timezone-aware `run_time`."""
        run_date = run_time.astimezone(UTC).date()
        plan = plan_refresh(companies, get_stored_states(self.read()), run_date)
        feed_snapshot = feed.filter(F.col("fetched_at") <= run_time)
        self._table.add(
            select_pending_bars(feed_snapshot, plan).withColumn(
                "loaded_on", F.lit(run_date)
            )
        )


class IndicatorTable:
    """Tracked indicators for every bar, recomputed only for rows affected by new or corrected closing prices."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(
            spark,
            path,
            f"{TRACKED_SCHEMA}, version int",
            lambda rows: keep_latest(rows, BAR_KEY, "version"),
        )

    def read(self) -> DataFrame:
        """Return the current indicators."""
        return self._table.read().drop("version")

    def rebuild(self, bars: DataFrame) -> None:
        """Recompute the whole table from full price histories."""
        self._table.replace(
            self._versioned(with_tracked_indicators(bars.select(*BAR_KEY, "close")))
        )

    def update(self, incoming_bars: DataFrame) -> DataFrame:
        """Recompute, upsert and return the rows whose window frames include a new bar or a changed close.

        Only the incoming tickers are read, and only those with changes are sorted and recomputed.
        """
        incoming = checkpoint(
            incoming_bars.select(*BAR_KEY, F.struct("close").alias("new"))
        )
        tickers = collect_distinct_values(incoming, "ticker")

        def filter_to_incoming_tickers(rows: DataFrame) -> DataFrame:
            if tickers is None:
                return rows.join(
                    incoming.select("ticker").distinct(), "ticker", "left_semi"
                )
            return rows.filter(F.col("ticker").isin(tickers))

        stored = self._table.read(filter_to_incoming_tickers).select(
            *BAR_KEY, F.struct("close").alias("old")
        )
        changed = checkpoint(
            incoming.join(
                stored.withColumnRenamed("old", "new"), [*BAR_KEY, "new"], "left_anti"
            )
        )
        affected_history = stored.join(
            changed.select("ticker").distinct(), "ticker", "left_semi"
        )
        changed_index = F.when(F.col("new").isNotNull(), F.col("bar"))
        bar_index = F.col("bar")
        descending_window = Window.partitionBy("ticker").orderBy(F.desc("trade_date"))
        # Limit the rolling window input to the stale rows and the lookback bars they need.
        required_bars = (
            spread(affected_history.join(changed, list(BAR_KEY), "full"), "ticker")
            .withColumn("bar", F.row_number().over(ticker_window()))
            .withColumn(
                "is_context",
                F.min(changed_index).over(descending_window) - bar_index
                < TRACKED_LOOKBACK_BARS,
            )
            .withColumn(
                "is_stale",
                bar_index - F.max(changed_index).over(expanding_window())
                < TRACKED_LOOKBACK_BARS,
            )
            .filter("is_stale or is_context")
            .select(
                *BAR_KEY, F.coalesce("new", "old")["close"].alias("close"), "is_stale"
            )
        )
        recomputed = (
            with_tracked_indicators(required_bars).filter("is_stale").drop("is_stale")
        )
        return self._table.add(self._versioned(recomputed)).drop("version")

    def _versioned(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("version", F.lit(self._table.next_version()))


class ArticleStore:
    """All article links ever returned by the news search, deduplicated per company."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, LINK_SCHEMA, merge_links)

    def read(self) -> DataFrame:
        """Return the latest text and the first-seen and last-seen times for each company and link."""
        return self._table.read().drop("response_id", "pos")

    def upsert(self, responses: DataFrame) -> None:
        """Merge a batch of raw responses. Batches may overlap and arrive out of order."""
        self._table.add(extract_links(responses))
