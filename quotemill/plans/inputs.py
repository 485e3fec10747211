"""Input loaders shared across queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quotemill.jobs.output import OutputPaths
from quotemill.operators.bars import (
    compute_daily_returns,
    deduplicate_feed_bars,
    deduplicate_stored_bars,
)
from quotemill.operators.mentions import NameIndex, expand_to_tickers
from quotemill.operators.sentiment import compute_asof_totals
from quotemill.operators.summary import get_latest_records
from quotemill.session import unique_run_path, spread
from quotemill.sources.history_csv import write_history_files
from quotemill.sources.summary_json import parse_summaries, read_summary_archive
from quotemill.sources.tables import read_table

# Default run time that queries assume for the daily job. None uses the current time.
RUN_TIME = datetime(2024, 3, 1, 18)


def load_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the listed companies."""
    return read_table(spark, data_dir, "companies")


def load_stored_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the price history table, deduplicated by ticker and trade date."""
    return deduplicate_stored_bars(read_table(spark, data_dir, "price_history"))


def load_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load stored bars partitioned by ticker so downstream per-ticker windows and aggregations avoid a shuffle."""
    return spread(load_stored_bars(spark, data_dir), "ticker")


def load_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the price history table and compute daily returns."""
    return compute_daily_returns(load_bars(spark, data_dir))


def load_feed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the provider's quote feed, deduplicated by ticker and trade date."""
    return deduplicate_feed_bars(read_table(spark, data_dir, "quote_feed"))


def load_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mentions of listed company names in the news archive."""
    return NameIndex(load_companies(spark, data_dir)).mentions(
        read_table(spark, data_dir, "articles")
    )


def load_asof_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sentiment totals over each company's latest 20 headlines as of the end of each day with news."""
    totals = compute_asof_totals(
        load_mentions(spark, data_dir), read_table(spark, data_dir, "lexicon")
    )
    return expand_to_tickers(totals, load_companies(spark, data_dir))


def load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all records from the summary archive."""
    return parse_summaries(read_summary_archive(spark, data_dir))


def load_current_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest archived record for each ticker."""
    return get_latest_records(load_records(spark, data_dir))


def restore_output(spark: SparkSession, data_dir: str) -> OutputPaths:
    """Restore the output of previous runs by writing the archived history CSVs unchanged to a new directory."""
    output_paths = OutputPaths(unique_run_path(spark, "output"))
    write_history_files(
        read_table(spark, data_dir, "history_files"), output_paths.history_csv
    )
    return output_paths
