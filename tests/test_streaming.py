"""Streaming tests for crash recovery, cross-batch duplicates and late data. Articles are synthetic."""

import random
import re
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from quotemill.cli import STREAMING_JOBS
from quotemill.plans import archive_sql, streams_sql
from quotemill.sources.tables import read_tables, table_path
from quotemill.streaming.base import replay
from quotemill.streaming.news import BurstWatch, FirstQuotes
from quotemill.streaming.quotes import QuoteBoard
from quotemill.streaming.responses import ResponseIngest
from tests.helpers import (
    make_arrow_table,
    assert_tables_equal,
    parse_utc,
    make_df,
    plans,
    run_sql,
    get_shuffled_columns,
    collect_tuples,
)

EXPECTED = {
    "history": streams_sql.UPSERTED_HISTORY,
    "quotes": streams_sql.QUOTE_BOARD,
    "indicators": streams_sql.INDICATOR_BOARD,
    "sentiment": archive_sql.NEWEST_SENTIMENT,
    "bursts": streams_sql.NEWS_BURSTS,
    "first-quotes": streams_sql.FIRST_QUOTES,
    "responses": streams_sql.HOURLY_RESPONSES,
}


def timestamp_at_hour(hour: float):
    return parse_utc("2024-02-01") + timedelta(hours=hour)


def make_article(article_id: int, published_hour: float) -> dict:
    return {
        "article_id": article_id,
        "language": "pt",
        "title": "Alfa",
        "published_at": timestamp_at_hour(published_hour),
    }


def make_quote(seq: int, fetched_hour: float, close: float, ticker: str = "A") -> dict:
    time_fields = {
        "bar_ts": timestamp_at_hour(fetched_hour),
        "fetched_at": timestamp_at_hour(fetched_hour),
        "exchange_tz": "UTC",
    }
    return {"seq": seq, "ticker": ticker, "close": close} | time_fields


@pytest.fixture
def deliver(tmp_path):
    """Return a helper that lands one file per source, runs the job to completion and reads its output."""

    def land_and_run(job, **tables):
        for source in job.sources:
            folder = tmp_path / "landing" / source
            rows = tables.get(source, [])
            folder.mkdir(parents=True, exist_ok=True)
            table = make_arrow_table(source, rows) if isinstance(rows, list) else rows
            pq.write_table(table, folder / f"{len(list(folder.iterdir()))}.parquet")
        job.start(str(tmp_path / "landing")).awaitTermination()
        return job.read()

    return land_and_run


@pytest.fixture
def companies(spark):
    return make_df(spark, "companies", [("A", "Alfa", 1)])


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_exactly_once_output_after_crash_between_save_and_commit(
    spark, odd_dir, tmp_path, deliver, name
):
    job_cls, static_tables = STREAMING_JOBS[name]
    job_args = (
        spark,
        str(tmp_path / "job"),
        *read_tables(spark, odd_dir, *static_tables),
    )

    class CrashingJob(job_cls):
        def save(self, batch, batch_id):
            super().save(batch, batch_id)
            raise RuntimeError("crashed")

    def make_batch(batch_index: int) -> dict:
        tables = {
            source: pq.read_table(table_path(odd_dir, source))
            for source in job_cls.sources
        }
        shuffled_indices = {
            source: random.Random(6).sample(range(len(table)), len(table))
            for source, table in tables.items()
        }
        return {
            source: table.take(shuffled_indices[source][batch_index::3])
            for source, table in tables.items()
        }

    deliver(job_cls(*job_args), **make_batch(0))
    with pytest.raises(StreamingQueryException, match="crashed"):
        deliver(CrashingJob(*job_args), **make_batch(1))
    assert_tables_equal(
        deliver(job_cls(*job_args), **make_batch(2)), run_sql(EXPECTED[name], odd_dir)
    )


def test_quote_board_applies_corrections_and_writes_only_changed_rows(
    spark, tmp_path, deliver
):
    job = QuoteBoard(spark, str(tmp_path / "job"))
    board = deliver(
        job,
        quote_feed=[
            make_quote(1, 24, 10),
            make_quote(5, 48, 12),
            make_quote(2, 48, 7, "B"),
        ],
    )
    assert collect_tuples(board, "ticker", "close", "change") == [
        ("A", 12, 2),
        ("B", 7, None),
    ]
    board = deliver(
        job,
        quote_feed=[
            make_quote(9, 0, 99),
            make_quote(4, 48, 99),
            make_quote(8, 24, 11),
            make_quote(0, 48, 99, "B"),
        ],
    )
    assert collect_tuples(board, "ticker", "close", "change") == [
        ("A", 12, 1),
        ("B", 7, None),
    ]
    assert collect_tuples(
        spark.read.parquet(f"{job.folder}/board/*-batch-1"), "ticker"
    ) == [("A",)]


def test_late_article_merges_two_bursts(spark, tmp_path, deliver, companies):
    job = BurstWatch(spark, str(tmp_path / "job"), companies)
    bursts = deliver(
        job, articles=[make_article(hour, hour) for hour in (0, 1, 2, 50, 51, 52, 77)]
    )
    assert collect_tuples(bursts, "burst_start", "mentions") == [
        (timestamp_at_hour(0), 3),
        (timestamp_at_hour(50), 3),
    ]
    bursts = deliver(job, articles=[make_article(26, 26), make_article(0, 0)])
    assert collect_tuples(
        bursts, "burst_start", "burst_end", "mentions", "outlets"
    ) == [(timestamp_at_hour(0), timestamp_at_hour(52), 7, 0)]


def test_recomputes_only_sessions_adjacent_to_batch_dates(
    spark, tmp_path, deliver, companies
):
    job = BurstWatch(spark, str(tmp_path / "job"), companies)
    deliver(job, articles=[make_article(hour, hour) for hour in (0, 1, 2, 200, 220)])
    for path in tmp_path.glob("job/coverage/*/news_date=2024-02-01/*.parquet"):
        path.write_text("made unreadable for the test")
    bursts = deliver(job, articles=[make_article(243, 243)])
    assert collect_tuples(bursts, "burst_start", "mentions") == [
        (timestamp_at_hour(0), 3),
        (timestamp_at_hour(200), 3),
    ]
    assert "content" not in get_shuffled_columns(
        job.prepare(make_df(spark, "articles", [make_article(1, 1)]))
    )


def test_irrelevant_quotes_write_no_updates(
    spark, tmp_path, deliver, companies, computed
):
    job = FirstQuotes(spark, str(tmp_path / "job"), companies)
    deliver(
        job,
        articles=[make_article(1, 10), make_article(2, 200)],
        quote_feed=[make_quote(1, 11, 1), make_quote(2, 201, 1)],
    )
    computed.clear()
    first_quotes = deliver(
        job, quote_feed=[make_quote(3, 10.5, 1, "UNKNOWN"), make_quote(4, 12, 1)]
    )
    assert collect_tuples(first_quotes, "article_id", "seq") == [(1, 1), (2, 2)]
    assert spark.read.parquet(f"{job.folder}/first_quotes/00000002-batch-1").isEmpty()
    scans = [
        line
        for line in plans(*computed).splitlines()
        if "events/00000001-batch-0" in line
    ]
    assert scans and all(
        re.search(r"PartitionFilters: \[[^]]*2024-02-01", scan) for scan in scans
    )


def test_article_matches_earliest_quote_regardless_of_arrival_order(
    spark, tmp_path, deliver, companies
):
    job = FirstQuotes(spark, str(tmp_path / "job"), companies)
    assert deliver(
        job, quote_feed=[make_quote(1, 34, 1), make_quote(2, 9.9, 1)]
    ).isEmpty()
    assert collect_tuples(
        deliver(job, articles=[make_article(1, 10), make_article(2, 9.95)]),
        "article_id",
        "seq",
    ) == [(1, 1)]
    first_quotes = deliver(
        job,
        quote_feed=[
            make_quote(3, 10, 1),
            make_quote(4, 10, 1),
            make_quote(5, 10, None),
        ],
    )
    assert collect_tuples(first_quotes, "article_id", "seq") == [(1, 4), (2, 4)]


def test_hourly_counts_reconcile_with_output_tables(spark, odd_dir, tmp_path):
    job = ResponseIngest(spark, str(tmp_path))
    totals = (
        replay(job, odd_dir, batches=2).groupBy().sum("articles", "rejected").first()
    )
    assert tuple(totals) == (job.articles.read().count(), job.quarantine.read().count())
    assert set(collect_tuples(job.quarantine.read(), "reason")) == {
        ("bad_body",),
        ("http_error",),
        ("timeout",),
    }
