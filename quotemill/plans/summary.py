"""Query plans for the daily job, its summary documents and the dashboard views."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quotemill.jobs.daily import run_daily_analysis, summarise
from quotemill.jobs.dashboard import read_company_pages, read_dashboard
from quotemill.jobs.output import OutputPaths
from quotemill.operators import dashboard, summary
from quotemill.operators.responses import compute_response_sentiment
from quotemill.operators.summary import ARCHIVE_ORDER
from quotemill.plans.inputs import (
    RUN_TIME,
    load_bars,
    load_current_records,
    load_records,
    load_stored_bars,
    restore_output,
)
from quotemill.schemas import RECORD_FIELDS
from quotemill.session import checkpoint, unique_run_path
from quotemill.sources import summary_json, summary_xml
from quotemill.sources.reports import report_skipped_rows
from quotemill.sources.tables import read_table, read_tables

_TEXT_COLUMNS = (
    "heading",
    "analyzed_text",
    "close_text",
    "score_text",
    "next_day_text",
    "next_week_text",
)


def daily_analysis(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the daily job on top of the archived CSV histories and return the published records."""
    return run_daily_analysis(
        spark, run_time, data_dir, restore_output(spark, data_dir).root, in_parts=True
    )


def analysis_to_dashboard(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the daily job, then compute each company's dashboard metrics using only its output files."""
    return read_dashboard(spark, _run_daily_analysis(spark, data_dir, run_time))


def company_page(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the daily job, then load each requested company's record and full chart using only its output files."""
    requests = read_table(spark, data_dir, "dashboard_requests")
    return read_company_pages(
        spark, _run_daily_analysis(spark, data_dir, run_time), requests
    )


def daily_summary(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Summarise the existing typed history without refreshing or publishing anything."""
    companies, responses, lexicon = read_tables(
        spark, data_dir, "companies", "news_responses", "lexicon"
    )
    bars = load_stored_bars(spark, data_dir).join(companies, "ticker", "left_semi")
    return summarise(companies, bars, responses, lexicon, run_time)


def summary_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all archived records, flag each ticker's current record and report malformed documents."""
    documents = summary_json.read_summary_archive(spark, data_dir)
    report_skipped_rows(
        summary_json.find_malformed_summaries(documents), "unreadable_summaries"
    )
    return summary.mark_current(checkpoint(summary_json.parse_summaries(documents)))


def summary_json_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the current records as a single JSON document keyed by ticker and read it back."""
    path = OutputPaths(unique_run_path(spark, "output")).summary_json
    summary_json.write_summary_json(
        checkpoint(load_current_records(spark, data_dir)), ARCHIVE_ORDER, path
    )
    return summary_json.read_summary_json(spark, path)


def summary_xml_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the current records as a single XML document and read it back."""
    path = OutputPaths(unique_run_path(spark, "output")).summary_xml
    summary_xml.write_summary_xml(
        checkpoint(load_current_records(spark, data_dir)), ARCHIVE_ORDER, path
    )
    return summary_xml.read_summary_xml(spark, path)


def summary_json_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the current records through JSON Lines part files, for summaries too large for a single file."""
    folder = unique_run_path(spark, "summary_json")
    summary_json.write_json_parts(load_current_records(spark, data_dir), folder)
    return summary_json.read_json_parts(spark, folder)


def summary_xml_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the current records through XML part files, one per task."""
    folder = unique_run_path(spark, "summary_xml")
    summary_xml.write_xml_parts(load_current_records(spark, data_dir), folder)
    return summary_xml.read_xml_parts(spark, folder)


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's formatted KPIs: last close, sentiment label, and both forecasts with deltas."""
    return dashboard.with_display_columns(load_current_records(spark, data_dir)).select(
        "ticker",
        "heading",
        "analyzed_text",
        "quote_date",
        "close_text",
        "label",
        "score_text",
        "next_day_text",
        "next_week_text",
        "delta_day",
        "delta_week",
    )


def archived_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentiment label of each archived record."""
    return dashboard.with_display_columns(load_records(spark, data_dir)).select(
        "file_id", "ticker", "sentiment", "label"
    )


def archived_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differences between each archived record's forecasts and its closing price."""
    return dashboard.with_deltas(load_records(spark, data_dir)).select(
        "file_id", "ticker", "delta_day", "delta_week"
    )


def archived_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard display strings for each archived record."""
    return dashboard.with_display_columns(load_records(spark, data_dir)).select(
        "file_id", "ticker", *_TEXT_COLUMNS
    )


def dashboard_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's chart data: the last 365 bars with moving averages and Bollinger bands."""
    return dashboard.build_chart_data(load_bars(spark, data_dir))


def company_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's company list with each entry's position and the ticker it resolves to."""
    return dashboard.list_selectable_companies(
        load_current_records(spark, data_dir), ARCHIVE_ORDER
    )


def company_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each dashboard request to its full record by company name. Unmatched requests get nulls."""
    records_by_name = dashboard.first_per_name(
        load_current_records(spark, data_dir), ARCHIVE_ORDER
    )
    joined = dashboard.look_up_requests(
        read_table(spark, data_dir, "dashboard_requests"), records_by_name
    )
    return joined.select("request_id", "ticker", *RECORD_FIELDS)


def dashboard_company_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company metrics and chart summary for each dashboard request."""
    requests = read_table(spark, data_dir, "dashboard_requests")
    records = load_current_records(spark, data_dir)
    return dashboard.build_responses(
        requests, records, ARCHIVE_ORDER, load_stored_bars(spark, data_dir)
    )


def stock_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stock screener: latest indicators, price range, sentiment label and RSI rank per company."""
    companies, responses, lexicon = read_tables(
        spark, data_dir, "companies", "news_responses", "lexicon"
    )
    return dashboard.build_screener(
        companies,
        load_bars(spark, data_dir),
        compute_response_sentiment(companies, responses, lexicon),
    )


def forecast_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each ticker's published forecasts against actual closes and a naive no-change baseline."""
    return summary.evaluate_published_forecasts(
        load_records(spark, data_dir), load_bars(spark, data_dir)
    )


def sentiment_label_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes in each company's published sentiment label between consecutive runs."""
    return summary.find_label_changes(load_records(spark, data_dir))


def _run_daily_analysis(spark: SparkSession, data_dir: str, run_time: datetime) -> str:
    output_dir = restore_output(spark, data_dir).root
    run_daily_analysis(spark, run_time, data_dir, output_dir, in_parts=True)
    return output_dir
