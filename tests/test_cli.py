"""Tests for the command-line interface."""

import pytest

from quotemill import cli
from quotemill.plans import history_sql, streams_sql
from quotemill.schemas import TABLE_SCHEMAS
from quotemill.sources.tables import read_table
from quotemill.streaming.quotes import QuoteBoard
from tests.helpers import assert_tables_equal, run_sql
from tests.odd_tables import write_tables


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_dashboard_renders_company_page_after_initial_analysis(
    odd_dir, tmp_path, capsys
):
    output_args = ["--output", str(tmp_path)]
    cli.main(
        [
            "analyse",
            "--input",
            odd_dir,
            *output_args,
            "--run-time",
            "2024-03-01T18:00",
            "--anchor",
            "latest",
        ]
    )
    assert "Alfa (ALF3.ZA)" in capsys.readouterr().out
    cli.main(["dashboard", *output_args, "--company", "Alfa"])
    page = capsys.readouterr().out
    assert "01/03/2024 18:00:00" in page and "band_upper" in page


def test_lists_queries_and_saves_results(spark, odd_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "latest_quote" in capsys.readouterr().out
    cli.main(
        [
            "query",
            "latest_quote",
            "--input",
            odd_dir,
            "--save",
            str(tmp_path / "quotes"),
        ]
    )
    assert_tables_equal(
        spark.read.parquet(str(tmp_path / "quotes")),
        run_sql(history_sql.LATEST_QUOTE, odd_dir),
    )


def test_stream_processes_all_files_in_landing_directory(spark, odd_dir, tmp_path):
    landing_dir = str(tmp_path / "landing")
    output_dir = str(tmp_path / "board")
    read_table(spark, odd_dir, "quote_feed").write.parquet(f"{landing_dir}/quote_feed")
    cli.main(
        [
            "stream",
            "quotes",
            "--input",
            odd_dir,
            "--landing",
            landing_dir,
            "--output",
            output_dir,
        ]
    )
    assert_tables_equal(
        QuoteBoard(spark, output_dir).read(), run_sql(streams_sql.QUOTE_BOARD, odd_dir)
    )


@pytest.mark.parametrize(
    "name",
    [
        "analysis_to_dashboard",
        "approx_correlated_peers",
        "co_mention_groups",
        "co_mention_correlation",
        "company_page",
        "forest_saved_scoring",
        "headline_sentiment_idioms",
        "lexicon_from_returns",
        "news_store_merge",
        "stream_news_quote_join",
        "ticker_clusters",
    ],
)
def test_empty_tables_give_empty_results(spark, tmp_path, name):
    assert cli.get_queries()[name](
        spark, write_tables(tmp_path, **dict.fromkeys(TABLE_SCHEMAS, []))
    ).isEmpty()
