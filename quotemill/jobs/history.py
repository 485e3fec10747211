"""Incremental refresh of the CSV price histories and the typed history store from the provider's feed."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.jobs.output import OutputPaths
from quotemill.operators.bars import deduplicate_feed_bars
from quotemill.operators.joins import broadcast_if_small
from quotemill.operators.refresh import select_pending_bars, plan_refresh, upsert_bars
from quotemill.schemas import BAR_COLUMNS
from quotemill.session import checkpoint, packed_files
from quotemill.sources import history_csv
from quotemill.sources.history_store import HistoryStore
from quotemill.sources.reports import report_skipped_rows


@dataclass(frozen=True)
class RefreshResult:
    """The refresh `plan` and the refreshed `bars` as saved, each tagged with its `origin` (stored or feed)."""

    plan: DataFrame
    bars: DataFrame

    def skipped(self) -> DataFrame:
        """Return the companies without refreshed bars, with a `reason` of broken_file or no_data."""
        reason = F.when(F.col("mode") == "failed", "broken_file").otherwise("no_data")
        refreshed_tickers = self.bars.select("ticker").distinct()
        return self.plan.join(refreshed_tickers, "ticker", "left_anti").select(
            "ticker", reason.alias("reason")
        )

    def status(self) -> DataFrame:
        """Return each company's `status` (ok, no_data or failed) and summary statistics for its saved history."""
        history_stats = self.bars.groupBy("ticker").agg(
            F.count("*").alias("bars"),
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
            F.max_by("close", "trade_date").alias("last_close"),
            F.try_sum("volume").alias("total_volume"),
        )
        status = (
            F.when(F.col("mode") == "failed", "failed")
            .when(F.col("bars").isNull(), "no_data")
            .otherwise("ok")
        )
        joined = self.plan.select("ticker", "mode").join(
            history_stats, "ticker", "left"
        )
        return joined.select(
            "ticker", status.alias("status"), *history_stats.drop("ticker").columns
        ).fillna({"bars": 0})


def refresh_histories(
    companies: DataFrame, feed: DataFrame, run_date: date, output: OutputPaths
) -> RefreshResult:
    """Append newer feed bars to each listed company's history, save both copies and report skipped companies.

    The typed store is committed first, and the CSV files are then overwritten from it one by one, so a
    retried task never reads a file that this run has modified. The refresh is idempotent, so the job can
    be rerun after an interruption at any point.
    """
    result = save_typed_copy(companies, feed, run_date, output)
    history_csv.write_history_folder(result.bars, output.history_csv)
    report_skipped_rows(result.skipped(), "skipped_histories", output.reports)
    return result


def save_typed_copy(
    companies: DataFrame, feed: DataFrame, run_date: date, output: OutputPaths
) -> RefreshResult:
    """Update the typed store as the first phase of a refresh. The CSV files are read once and not modified.

    Tickers that have a corrupt file or are no longer listed keep their typed history unchanged, like their CSV files.
    """
    spark = companies.sparkSession
    store = HistoryStore(spark, output.history_store)
    with packed_files(spark):
        parsed_files = checkpoint(
            history_csv.parse_history_files(
                history_csv.read_history_folder(spark, output.history_csv)
            )
        )
    plan = plan_refresh(
        companies,
        history_csv.get_folder_states(companies, parsed_files, output.history_csv),
        run_date,
    )
    valid_tickers = broadcast_if_small(
        plan.filter(F.col("mode") != "failed").select("ticker")
    )

    def with_origin(bars: DataFrame, origin: str) -> DataFrame:
        return bars.select(*BAR_COLUMNS, F.lit(origin).alias("origin"))

    saved_bars = store.save(
        with_origin(
            history_csv.extract_bars(parsed_files).join(valid_tickers, "ticker"),
            "stored",
        )
        .union(with_origin(select_pending_bars(feed, plan), "feed"))
        .union(
            with_origin(
                store.read().join(valid_tickers, "ticker", "left_anti"), "carried"
            )
        )
    )
    return RefreshResult(plan, saved_bars.filter(F.col("origin") != "carried"))


def merge_feed(store: HistoryStore, feed: DataFrame) -> DataFrame:
    """Upsert the full feed, including corrections, into a typed store and return its new contents with `origin`."""
    return store.save(upsert_bars(store.read(), deduplicate_feed_bars(feed)))
