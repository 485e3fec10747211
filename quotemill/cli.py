"""Command-line interface: run the daily job, inspect its output, or run a query or a streaming job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quotemill.jobs.daily import run_daily_analysis
from quotemill.jobs.dashboard import read_company_page, read_dashboard
from quotemill.models.features import ANCHOR_OFFSETS
from quotemill.plans import (
    archive,
    forecasts,
    history,
    indicators,
    market,
    responses,
    streams,
    summary,
)
from quotemill.session import build_session
from quotemill.sources.tables import read_tables
from quotemill.streaming.news import BurstWatch, FirstQuotes, SentimentBoard
from quotemill.streaming.quotes import HistoryUpsert, IndicatorBoard, QuoteBoard
from quotemill.streaming.responses import ResponseIngest

# Maps each streaming job name to its class and the static tables passed to it.
STREAMING_JOBS = {
    "history": (HistoryUpsert, ("price_history",)),
    "quotes": (QuoteBoard, ()),
    "indicators": (IndicatorBoard, ()),
    "sentiment": (SentimentBoard, ("companies", "lexicon")),
    "bursts": (BurstWatch, ("companies",)),
    "first-quotes": (FirstQuotes, ("companies",)),
    "responses": (ResponseIngest, ()),
}


def get_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the built-in queries, keyed by name."""
    return {
        name: function
        for module in (
            summary,
            history,
            indicators,
            market,
            responses,
            archive,
            forecasts,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    options.run(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quotemill", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, *dir_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for dir_option in dir_options:
            subparser.add_argument(f"--{dir_option}", required=True, metavar="FOLDER")
        return subparser

    analyse = add_command("analyse", _analyse, "input", "output")
    analyse.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="a local ISO time; by default now",
    )
    analyse.add_argument(
        "--anchor",
        choices=ANCHOR_OFFSETS,
        default="last_labelled",
        help="the row that is scored",
    )
    analyse.add_argument(
        "--in-parts",
        action="store_true",
        help="publish folders of parts, not single documents",
    )
    add_command("dashboard", _dashboard, "output").add_argument(
        "--company", help="the exact name of one company"
    )
    add_command("list", _list)
    query = add_command("query", _query, "input")
    query.add_argument("name", choices=get_queries(), metavar="NAME")
    query.add_argument(
        "--save", metavar="FOLDER", help="write all rows to this new folder as Parquet"
    )
    stream = add_command("stream", _stream, "input", "landing", "output")
    stream.add_argument("job", choices=STREAMING_JOBS)
    stream.add_argument(
        "--every",
        help='an interval such as "1 minute"; by default, stop once caught up',
    )
    return parser


def _analyse(options: argparse.Namespace) -> None:
    """Run the daily job and show metrics for the first companies."""
    spark = build_session()
    run_time = options.run_time or datetime.now()
    run_daily_analysis(
        spark, run_time, options.input, options.output, options.anchor, options.in_parts
    )
    read_dashboard(spark, options.output).orderBy("list_place").show(truncate=False)


def _dashboard(options: argparse.Namespace) -> None:
    """Show the published metrics, or one company's record and latest chart data."""
    if options.company is None:
        read_dashboard(build_session(), options.output).orderBy("list_place").show(
            truncate=False
        )
        return
    record, chart = read_company_page(build_session(), options.output, options.company)
    record.show(truncate=False, vertical=True)
    chart.orderBy("trade_date", ascending=False).show()


def _list(_: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in get_queries().items():
        print(f"{name:<28}{query.__doc__.splitlines()[0]}")


def _query(options: argparse.Namespace) -> None:
    """Run a built-in query, and save the result or show its first rows."""
    result_df = get_queries()[options.name](build_session(), options.input)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(truncate=False)


def _stream(options: argparse.Namespace) -> None:
    """Run a streaming job on Parquet files arriving in the landing directory, one subdirectory per table."""
    spark = build_session()
    job_class, static_tables = STREAMING_JOBS[options.job]
    job = job_class(
        spark, options.output, *read_tables(spark, options.input, *static_tables)
    )
    job.start(options.landing, options.every).awaitTermination()
    job.read().show(truncate=False)
