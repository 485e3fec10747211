"""Streaming jobs that process the provider's quote feed."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotemill.functions.rolling import count_following_bars, previous_value
from quotemill.operators.bars import quotes_to_bars, deduplicate_stored_bars
from quotemill.operators.indicators import (
    TRACKED_LOOKBACK_BARS,
    TRACKED_SCHEMA,
    compute_latest_indicators,
)
from quotemill.operators.ordering import keep_latest
from quotemill.schemas import BAR_KEY, BAR_SCHEMA
from quotemill.session import repartition_by_size, small_splits
from quotemill.sources.versioned import VersionedTable
from quotemill.streaming.base import UpsertTable, StreamJob
from quotemill.streaming.state import track_latest_quotes

_MIN_SEQ = -(2**63)


class HistoryUpsert(StreamJob):
    """Upsert quotes into a typed price history, keeping the row with the highest `seq` for each bar.

    A new table is seeded from `price_history`. Those bars have no `seq`, so any provider row supersedes them.
    """

    sources = ("quote_feed",)

    def __init__(self, spark: SparkSession, folder: str, price_history: DataFrame):
        super().__init__(spark, folder)
        self._price_history = price_history
        self._bars = VersionedTable(
            spark, f"{folder}/bars", f"{BAR_SCHEMA}, seq bigint", _merge_versions
        )

    def start(
        self, landing_dir: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        with small_splits(self.spark):
            if not self._bars.folders():
                self._bars.replace(
                    deduplicate_stored_bars(self._price_history).withColumn(
                        "seq", F.lit(None).cast("bigint")
                    )
                )
            return super().start(landing_dir, trigger_interval)

    def prepare(self, feed: DataFrame) -> DataFrame:
        return quotes_to_bars(feed)

    def save(self, batch_df: DataFrame, batch_id: int) -> None:
        self._bars.add(_deduplicate_by_seq(batch_df), batch_id)

    def read(self) -> DataFrame:
        return self._bars.read()


def _merge_versions(rows: DataFrame) -> DataFrame:
    """Repartition by bar key, then deduplicate bars across versions.

    Bars are unique within a version, so map-side aggregation would buffer entire input splits while
    barely reducing the shuffle.
    """
    return _deduplicate_by_seq(repartition_by_size(rows, *BAR_KEY))


def _deduplicate_by_seq(rows: DataFrame) -> DataFrame:
    sequenced = rows.withColumn("arrival", F.coalesce("seq", F.lit(_MIN_SEQ)))
    return keep_latest(sequenced, BAR_KEY, "arrival").drop("arrival")


class Board(StreamJob):
    """Maintain one row per ticker from its last `bars_needed` bars, upserting changed tickers in each micro-batch."""

    sources = ("quote_feed",)
    bars_needed: int
    schema: str

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._board = UpsertTable(spark, f"{folder}/board", "ticker", self.schema)

    @abstractmethod
    def figures(self, bars: DataFrame) -> DataFrame:
        """Compute one row of metrics per ticker from its latest bars."""

    def prepare(self, feed: DataFrame) -> DataFrame:
        return track_latest_quotes(quotes_to_bars(feed), self.bars_needed)

    def save(self, batch_df: DataFrame, batch_id: int) -> None:
        self._board.publish(self.figures(batch_df), batch_id)

    def read(self) -> DataFrame:
        return self._board.read()


class QuoteBoard(Board):
    """Track each ticker's latest quote and its change from the previous trading day."""

    bars_needed = 2
    schema = "ticker string, trade_date date, seq bigint, close double, volume bigint, previous_close double, change double"

    def figures(self, bars: DataFrame) -> DataFrame:
        with_previous_close = bars.withColumns(
            {
                "previous_close": previous_value("close"),
                "later_bars": count_following_bars(),
            }
        )
        latest_bars = with_previous_close.filter("later_bars = 0").drop("later_bars")
        return latest_bars.withColumn(
            "change", F.col("close") - F.col("previous_close")
        )


class IndicatorBoard(Board):
    """Track each ticker's moving averages, RSI and Bollinger Bands as of its latest bar."""

    bars_needed = TRACKED_LOOKBACK_BARS
    schema = TRACKED_SCHEMA

    def figures(self, bars: DataFrame) -> DataFrame:
        return compute_latest_indicators(bars.select(*BAR_KEY, "close"))
