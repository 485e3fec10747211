"""Readers that build dashboard views using only the daily job's output directory."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.jobs.output import OutputPaths
from quotemill.operators.dashboard import (
    CHART_INDICATORS,
    build_chart_data,
    summarise_charts,
    first_per_name,
    with_display_columns,
)
from quotemill.schemas import PRICE_COLUMNS
from quotemill.session import checkpoint
from quotemill.sources import files
from quotemill.sources.history_store import HistoryStore
from quotemill.sources.reports import report_skipped_rows
from quotemill.sources.summary_json import read_ordered_json_parts, read_summary_json

logger = logging.getLogger(__name__)

_DISPLAY_COLUMNS = (
    "heading",
    "quote_date",
    "close",
    "label",
    "next_day",
    "next_week",
    "delta_day",
    "delta_week",
)


def read_published_summary(spark: SparkSession, output: OutputPaths) -> DataFrame:
    """Read the latest summary from a single document or part files. If it is missing, log that and return no rows."""
    if run_id := files.read_text_file(spark, output.current_parts):
        return read_ordered_json_parts(spark, f"{output.summary_parts}/{run_id}/json")
    return read_summary_json(spark, output.summary_json)


def read_dashboard(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the display metrics and latest chart indicators for every published company."""
    output = OutputPaths(output_dir)
    metrics = with_display_columns(read_published_summary(spark, output)).select(
        "ticker", "list_place", *_DISPLAY_COLUMNS
    )
    chart_summaries = summarise_charts(HistoryStore(spark, output.history_store).read())
    return metrics.join(
        chart_summaries.select("ticker", "chart_bars", *CHART_INDICATORS),
        "ticker",
        "left",
    )


def read_company_page(
    spark: SparkSession, output_dir: str, name: str
) -> tuple[DataFrame, DataFrame]:
    """Return the first record matching `name`, with display columns, and its chart data. Missing data is logged."""
    output = OutputPaths(output_dir)
    record = checkpoint(
        first_per_name(
            read_published_summary(spark, output).filter(F.col("name") == name),
            ["list_place"],
        )
    )
    bars = HistoryStore(spark, output.history_store).load(record)
    if record.isEmpty():
        logger.warning("No published company is named %r.", name)
    elif bars.isEmpty():
        logger.warning(
            "The history of %r is missing from %s.", name, output.history_store
        )
    return with_display_columns(record), build_chart_data(bars)


def read_company_pages(
    spark: SparkSession, output_dir: str, requests: DataFrame
) -> DataFrame:
    """Return the summary record joined to its chart bars for each distinct `company_name` in `requests`.

    Unmatched names are reported and produce no rows. Companies without a price history are reported and
    produce a single row with null chart columns.
    """
    output = OutputPaths(output_dir)
    names = requests.select(F.col("company_name").alias("name")).distinct()
    requested = checkpoint(
        names.join(
            first_per_name(read_published_summary(spark, output), ["list_place"]),
            "name",
            "left",
        )
    )
    bars = HistoryStore(spark, output.history_store).load(
        requested.dropna(subset="ticker")
    )
    tickers_with_bars = bars.select("ticker", F.lit(True).alias("has_bars")).distinct()
    reason = F.when(F.isnull("ticker"), "not_found").when(
        F.isnull("has_bars"), "no_history"
    )
    report_skipped_rows(
        requested.join(tickers_with_bars, "ticker", "left").select(
            "name", reason.alias("reason")
        ),
        "incomplete_pages",
    )
    records = with_display_columns(requested.dropna(subset="ticker")).select(
        F.col("name").alias("company_name"),
        "ticker",
        "analyzed_at",
        "quote_date",
        *(F.col(name).alias(f"quote_{name}") for name in (*PRICE_COLUMNS, "volume")),
        "sentiment",
        "label",
        "next_day",
        "next_week",
    )
    chart_data = build_chart_data(bars)
    return records.join(chart_data, "ticker", "left").select(
        *records.columns, *chart_data.drop("ticker").columns
    )
