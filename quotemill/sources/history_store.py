"""Typed Parquet copy of the price history, bucketed for efficient lookups by ticker."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.operators.joins import collect_distinct_values
from quotemill.schemas import BAR_COLUMNS, BAR_KEY, BAR_SCHEMA
from quotemill.session import partition_count
from quotemill.sources import files
from quotemill.sources.tables import empty_dataframe
from quotemill.sources.versioned import VersionedTable

BUCKET_BYTES = 32 << 20


class HistoryStore:
    """Parquet store of bars, hash-bucketed by ticker. Each bucket is one file, sorted by ticker and date.

    The bucket count scales with data size and is encoded in the partition path. A lookup therefore opens one
    file of bounded size per ticker and uses Parquet statistics to skip other tickers' pages. The optional
    `origin` column records each bar's provenance.
    """

    def __init__(
        self, spark: SparkSession, path: str, bucket_bytes: int = BUCKET_BYTES
    ):
        self._spark = spark
        self._bucket_bytes = bucket_bytes
        schema = f"{BAR_SCHEMA}, origin string, buckets int, bucket int"
        self._table = VersionedTable(
            spark, path, schema, partition_by=("buckets", "bucket")
        )

    def save(self, bars: DataFrame) -> DataFrame:
        """Overwrite the store with `bars` and return the saved rows. An interrupted write keeps the previous version.

        The bucket count is derived from Spark's size estimate and the previous version's size. If it turns out
        far too low, the bars are rewritten with more buckets.
        """
        num_buckets = max(partition_count(bars), self._needed_buckets())
        saved_bars = self._write(bars, num_buckets)
        needed_buckets = self._needed_buckets()
        return (
            self._write(saved_bars, needed_buckets)
            if needed_buckets > 2 * num_buckets
            else saved_bars
        )

    def read(self) -> DataFrame:
        """Read all bars, or return an empty DataFrame if the store does not exist."""
        return self._table.read().select(*BAR_COLUMNS)

    def load(self, tickers: DataFrame | Sequence[str]) -> DataFrame:
        """Load the bars for a list of tickers or a DataFrame's `ticker` column. Unknown tickers yield no rows.

        A DataFrame with too many tickers to collect falls back to a semi join against the full store.
        """
        ticker_list = (
            collect_distinct_values(tickers, "ticker")
            if isinstance(tickers, DataFrame)
            else list(tickers)
        )
        if ticker_list is None:
            return self.read().join(tickers.select("ticker"), "ticker", "left_semi")
        paths = [
            path
            for folder in self._table.folders()
            for path in self._bucket_folders(folder, ticker_list)
        ]
        bars = (
            self._spark.read.schema(BAR_SCHEMA).parquet(*paths)
            if paths
            else empty_dataframe(self._spark, BAR_SCHEMA)
        )
        return bars.filter(F.col("ticker").isin(ticker_list)).select(*BAR_COLUMNS)

    def _needed_buckets(self) -> int:
        return math.ceil(
            sum(files.size(self._spark, folder) for folder in self._table.folders())
            / self._bucket_bytes
        )

    def _write(self, bars: DataFrame, num_buckets: int) -> DataFrame:
        """Write `bars` in buckets. Bucket IDs match Spark's hash partitioning, so each task writes one file."""
        bucket_cols = {
            "buckets": F.lit(num_buckets),
            "bucket": _bucket_id(F.col("ticker"), num_buckets),
        }
        bucketed = (
            bars.repartition(num_buckets, "ticker")
            .withColumns(bucket_cols)
            .sortWithinPartitions(*bucket_cols, *BAR_KEY)
        )
        return self._table.replace(bucketed).drop(*bucket_cols)

    def _bucket_folders(self, folder: str, tickers: list[str]) -> list[str]:
        """Return the folders that may contain `tickers`, without listing the other buckets."""
        layouts = [
            name
            for name in files.children(self._spark, folder)
            if name.startswith("buckets=")
        ]
        if not layouts:
            return [folder]
        num_buckets = int(layouts[0].removeprefix("buckets="))
        ids_expr = F.transform(
            F.lit(tickers).cast("array<string>"),
            lambda ticker: _bucket_id(ticker, num_buckets),
        )
        bucket_ids = set(
            self._spark.range(1, numPartitions=1).select(ids_expr).first()[0]
        )
        paths = (
            f"{folder}/{layouts[0]}/bucket={bucket_id}"
            for bucket_id in sorted(bucket_ids)
        )
        return [path for path in paths if files.exists(self._spark, path)]


def _bucket_id(ticker: Column, num_buckets: int) -> Column:
    return F.pmod(F.hash(ticker), num_buckets)
