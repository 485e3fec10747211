"""Queries that maintain, validate and transform the price histories."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.jobs.history import merge_feed, refresh_histories, save_typed_copy
from quotemill.jobs.loads import AppendOnlyHistory, validate_feed
from quotemill.jobs.output import OutputPaths
from quotemill.operators import bars, refresh
from quotemill.operators.dashboard import CHART_BARS
from quotemill.operators.quality import find_gaps
from quotemill.operators.revisions import track_versions
from quotemill.plans.inputs import (
    RUN_TIME,
    load_bars,
    load_companies,
    load_feed_bars,
    load_stored_bars,
    restore_output,
)
from quotemill.schemas import BAR_KEY
from quotemill.session import unique_run_path
from quotemill.sources import history_csv
from quotemill.sources.history_store import HistoryStore
from quotemill.sources.tables import read_table, read_tables


def history_refresh(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Refresh the listed companies' CSV histories and return every saved bar with its `origin`."""
    companies, feed = read_tables(spark, data_dir, "companies", "quote_feed")
    return refresh_histories(
        companies, feed, run_time.date(), restore_output(spark, data_dir)
    ).bars


def history_backfill(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Backfill all listed companies' histories into an empty directory and read the CSV files back."""
    output = OutputPaths(unique_run_path(spark, "output"))
    refresh_histories(
        *read_tables(spark, data_dir, "companies", "quote_feed"),
        run_time.date(),
        output,
    )
    return history_csv.parse_file_bars(
        history_csv.read_history_folder(spark, output.history_csv)
    )


def history_refresh_restart(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Simulate recovery from an interrupted refresh and return each company's final status.

    The first run saves the typed copy and overwrites the stale files, but stops before writing files
    for new tickers. The second recovers using only the on-disk state. The third checks idempotency:
    the CSV files must exactly match the second run's typed copy, with no bars left to add.
    """
    companies, feed = read_tables(spark, data_dir, "companies", "quote_feed")
    output = restore_output(spark, data_dir)
    interrupted_run = save_typed_copy(companies, feed, run_time.date(), output)
    incremental_plan = interrupted_run.plan.filter(F.col("mode") == "incremental")
    history_csv.write_history_folder(
        interrupted_run.bars.join(incremental_plan, "ticker", "left_semi"),
        output.history_csv,
    )
    recovery_run = refresh_histories(companies, feed, run_time.date(), output)
    verification_run = save_typed_copy(companies, feed, run_time.date(), output)
    new_bars = verification_run.bars.filter(F.col("origin") == "feed")
    if not (
        new_bars.isEmpty()
        and refresh.reconcile_histories(
            verification_run.bars, recovery_run.bars
        ).isEmpty()
    ):
        raise RuntimeError(
            f"The restarted refresh left unfinished or unequal histories in {output.root}"
        )
    return verification_run.status()


def history_daily_runs(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME, days: int = 5
) -> DataFrame:
    """Build a history from scratch with `days` daily refreshes, ending at `run_time` (UTC)."""
    companies, feed = read_tables(spark, data_dir, "companies", "quote_feed")
    history = AppendOnlyHistory(spark, unique_run_path(spark, "scheduled_history"))
    for days_ago in reversed(range(days)):
        history.run(
            companies, feed, run_time.replace(tzinfo=UTC) - timedelta(days=days_ago)
        )
    return history.read()


def refresh_plan(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the load mode and number of pending feed bars for each company's CSV history."""
    plan = _build_refresh_plan(spark, data_dir, run_time)
    pending_bars = refresh.select_pending_bars(
        read_table(spark, data_dir, "quote_feed"), plan
    )
    counts = pending_bars.groupBy("ticker").agg(F.count("*").alias("pending_bars"))
    return plan.join(counts, "ticker", "left").fillna({"pending_bars": 0})


def quotes_backfill(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return all feed bars for listed companies that have no history yet."""
    full_load_plan = _build_refresh_plan(spark, data_dir, run_time).filter(
        "mode = 'full'"
    )
    return refresh.select_pending_bars(
        read_table(spark, data_dir, "quote_feed"), full_load_plan
    )


def quotes_incremental(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the feed bars after the last stored date of each stale history."""
    incremental_plan = _build_refresh_plan(spark, data_dir, run_time).filter(
        "mode = 'incremental'"
    )
    return refresh.select_pending_bars(
        read_table(spark, data_dir, "quote_feed"), incremental_plan
    )


def history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the full feed into a store of the typed history; `action` holds each bar's merge outcome."""
    merged = merge_feed(
        _build_history_store(spark, data_dir), read_table(spark, data_dir, "quote_feed")
    )
    return merged.withColumnRenamed("origin", "action")


def history_store_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed history to a lookup store and read it back in full."""
    return _build_history_store(spark, data_dir).read()


def history_store_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the typed history, then load the bars of companies requested by dashboard users."""
    store = _build_history_store(spark, data_dir)
    requested_names = read_table(spark, data_dir, "dashboard_requests").select(
        F.col("company_name").alias("name")
    )
    return store.load(
        load_companies(spark, data_dir).join(
            requested_names.distinct(), "name", "left_semi"
        )
    )


def history_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bars from all valid CSV history files, including those of unlisted tickers."""
    return history_csv.parse_file_bars(
        history_csv.read_history_folder(
            spark, restore_output(spark, data_dir).history_csv
        )
    )


def history_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the typed history as one CSV file per ticker, and read the files back."""
    output_dir = unique_run_path(spark, "history_csv")
    history_csv.write_history_folder(load_stored_bars(spark, data_dir), output_dir)
    return history_csv.parse_file_bars(
        history_csv.read_history_folder(spark, output_dir)
    )


def history_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each CSV history: whether its ticker is `listed`, whether it loads, and any data quality issues."""
    audit = history_csv.audit_files(read_table(spark, data_dir, "history_files"))
    listed_tickers = load_companies(spark, data_dir).select(
        "ticker", F.lit(True).alias("listed")
    )
    audit_columns = audit.drop("file_name", "ticker").columns
    flagged_audit = audit.join(listed_tickers, "ticker", "left").fillna(
        {"listed": False}
    )
    return flagged_audit.select("file_name", "ticker", "listed", *audit_columns)


def history_copy_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which the CSV and typed histories differ, excluding tickers with a corrupt file."""
    files = read_table(spark, data_dir, "history_files")
    differences = refresh.reconcile_histories(
        history_csv.parse_file_bars(files), load_stored_bars(spark, data_dir)
    )
    return differences.join(
        history_csv.get_file_states(files).filter("broken"), "ticker", "left_anti"
    )


def missed_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed bars that fill gaps in or correct the stored history but that no refresh will fetch."""
    last_dates = last_stored_date(spark, data_dir)
    return refresh.find_missed_corrections(
        load_stored_bars(spark, data_dir), load_feed_bars(spark, data_dir), last_dates
    )


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing trading sessions within each history. Row-based indicator windows silently span these gaps."""
    return find_gaps(read_table(spark, data_dir, "price_history"))


def feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feed into clean and quarantine tables, and return each quarantined row's rejection reason."""
    output_dir = unique_run_path(spark, "validated_feed")
    _, quarantine = validate_feed(
        read_table(spark, data_dir, "quote_feed"),
        f"{output_dir}/clean",
        f"{output_dir}/quarantine",
    )
    return quarantine.select("seq", *BAR_KEY, "reason")


def feed_trade_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each feed row's trade date in its exchange's time zone."""
    return bars.with_trade_date(read_table(spark, data_dir, "quote_feed")).select(
        "seq", "exchange_tz", *BAR_KEY
    )


def bar_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each feed bar, with the `seq` range in which it was valid."""
    return track_versions(
        bars.quotes_to_bars(read_table(spark, data_dir, "quote_feed"))
    )


def last_stored_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last trade date in each ticker's typed history."""
    return bars.get_last_dates(read_table(spark, data_dir, "price_history"))


def latest_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest stored bar, rounded as in the published summary."""
    return bars.get_latest_quotes(
        read_table(spark, data_dir, "price_history"), arrival="row_id"
    )


def history_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all bars, sorted by ticker and trade date within each partition."""
    return load_bars(spark, data_dir).sortWithinPartitions(*BAR_KEY)


def last_n_bars(
    spark: SparkSession, data_dir: str, count: int = CHART_BARS
) -> DataFrame:
    """Return each ticker's latest `count` bars, defaulting to the number shown in a chart."""
    return bars.get_latest_bars(load_bars(spark, data_dir), count)


def quote_rounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all bars with prices rounded to their published precision."""
    return bars.round_prices(load_bars(spark, data_dir)).drop(
        "dividends", "stock_splits"
    )


def adjusted_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-adjust all bars for later splits and dividends, which incremental appends never do."""
    return bars.adjust_history(load_bars(spark, data_dir))


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the history to weekly and monthly bars for long-range charts."""
    return bars.resample_bars(load_bars(spark, data_dir))


def _build_refresh_plan(
    spark: SparkSession, data_dir: str, run_time: datetime
) -> DataFrame:
    companies, files = read_tables(spark, data_dir, "companies", "history_files")
    return refresh.plan_refresh(
        companies, history_csv.get_file_states(files), run_time.date()
    )


def _build_history_store(spark: SparkSession, data_dir: str) -> HistoryStore:
    store = HistoryStore(spark, unique_run_path(spark, "history_store"))
    store.save(load_stored_bars(spark, data_dir))
    return store
