"""Daily analysis job: refresh price histories, score news, forecast prices and publish the summary."""

import logging
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quotemill.jobs.history import refresh_histories
from quotemill.jobs.output import OutputPaths
from quotemill.models.forecasts import forecast_prices, with_projection
from quotemill.operators.bars import get_latest_quotes
from quotemill.operators.responses import (
    find_failed_fetches,
    compute_response_sentiment,
)
from quotemill.operators.summary import build_summary
from quotemill.schemas import BAR_COLUMNS
from quotemill.session import checkpoint, spread
from quotemill.sources import files
from quotemill.sources.reports import report_skipped_rows
from quotemill.sources.summary_json import write_json_parts, write_summary_json
from quotemill.sources.summary_xml import write_summary_xml, write_xml_parts
from quotemill.sources.tables import read_tables

logger = logging.getLogger(__name__)


def run_daily_analysis(
    spark: SparkSession,
    run_time: datetime,
    input_dir: str,
    output_dir: str,
    anchor: str = "last_labelled",
    in_parts: bool = False,
) -> DataFrame:
    """Refresh the histories, score the news, forecast every ticker, then publish and return the summary.

    `input_dir` contains the companies, quote_feed, news_responses and lexicon tables. `output_dir` contains
    any state from previous runs. Companies that cannot be refreshed or forecast are reported and skipped.
    The job is idempotent, even after an interrupted run. Set `in_parts` to publish part files when the
    summary is too large for a single document.
    """
    output = OutputPaths(output_dir)
    companies, feed, responses, lexicon = read_tables(
        spark, input_dir, "companies", "quote_feed", "news_responses", "lexicon"
    )
    bars = refresh_histories(companies, feed, run_time.date(), output).bars.select(
        *BAR_COLUMNS
    )
    summary = checkpoint(
        summarise(companies, bars, responses, lexicon, run_time, anchor, output.reports)
    )
    (publish_parts if in_parts else publish_summary)(summary, output)
    return summary


def summarise(
    companies: DataFrame,
    bars: DataFrame,
    responses: DataFrame,
    lexicon: DataFrame,
    run_time: datetime,
    anchor: str = "last_labelled",
    reports_dir: str | None = None,
) -> DataFrame:
    """Build a summary record for each company with a forecast, and report the skipped ones."""
    forecasts = forecast_prices(spread(bars, "ticker"), anchor)
    report_skipped_rows(forecasts.skipped(bars), "skipped_forecasts", reports_dir)
    sentiment = score_news(companies, responses, lexicon, reports_dir)
    return build_summary(
        companies,
        get_latest_quotes(bars),
        sentiment,
        with_projection(forecasts.made()),
        run_time,
    )


def score_news(
    companies: DataFrame,
    responses: DataFrame,
    lexicon: DataFrame,
    reports_dir: str | None = None,
) -> DataFrame:
    """Compute sentiment for every company, and report those whose fetch failed or returned no headlines."""
    sentiment = checkpoint(compute_response_sentiment(companies, responses, lexicon))
    report_skipped_rows(find_failed_fetches(sentiment), "missing_news", reports_dir)
    return sentiment


def publish_summary(summary: DataFrame, output: OutputPaths) -> None:
    """Write the JSON and XML summaries, sorted by `ord`. Both writes are attempted before any error is raised."""
    errors = []
    for write, path in (
        (write_summary_json, output.summary_json),
        (write_summary_xml, output.summary_xml),
    ):
        try:
            if not write(summary, ["ord"], path):
                logger.warning(
                    "No company could be analysed, so %s stays as it was.", path
                )
            elif path == output.summary_json and files.exists(
                summary.sparkSession, output.current_parts
            ):
                files.write_text_atomic(summary.sparkSession, output.current_parts, "")
        except Exception as error:
            errors.append(error)
    if errors:
        raise ExceptionGroup("The summary was not published in every format", errors)


def publish_parts(summary: DataFrame, output: OutputPaths) -> None:
    """Write JSON and XML part files from the executors, sorted by `ord`, then update the dashboard's pointer file.

    Each call writes to a new run directory.
    """
    if summary.isEmpty():
        logger.warning(
            "No company could be analysed, so the summary in %s stays as it was.",
            output.root,
        )
        return
    run_id = f"run-{uuid.uuid4().hex}"
    write_json_parts(summary, f"{output.summary_parts}/{run_id}/json", ["ord"])
    write_xml_parts(
        summary.orderBy("ord", "ticker"), f"{output.summary_parts}/{run_id}/xml"
    )
    files.write_text_atomic(summary.sparkSession, output.current_parts, run_id)
