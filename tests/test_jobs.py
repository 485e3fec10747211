"""Tests for batch job outputs, reports, idempotency and recovery from interrupted runs."""

import json
from datetime import timedelta
from pathlib import Path
from unittest.mock import Mock
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F

from quotemill.jobs import loads
from quotemill.jobs.daily import publish_parts, publish_summary, run_daily_analysis
from quotemill.jobs.dashboard import (
    read_company_page,
    read_company_pages,
    read_dashboard,
    read_published_summary,
)
from quotemill.jobs.history import merge_feed, refresh_histories, save_typed_copy
from quotemill.jobs.loads import (
    ArticleStore,
    IndicatorTable,
    AppendOnlyHistory,
    validate_feed,
)
from quotemill.jobs.output import OutputPaths
from quotemill.models.forecasts import forecast_prices, with_projection
from quotemill.operators import refresh
from quotemill.operators.bars import get_latest_quotes, get_latest_bars
from quotemill.operators.dashboard import CHART_INDICATORS, build_chart_data
from quotemill.operators.indicators import with_tracked_indicators
from quotemill.plans import history_sql, inputs, responses_sql
from quotemill.plans.inputs import RUN_TIME
from quotemill.plans.summary import (
    analysis_to_dashboard,
    company_page,
    daily_analysis,
    daily_summary,
    dashboard_kpis,
)
from quotemill.schemas import BAR_KEY
from quotemill.sources import files, history_csv
from quotemill.sources.history_store import HistoryStore
from quotemill.sources.summary_json import read_summary_json
from quotemill.sources.summary_xml import read_summary_xml
from quotemill.sources.tables import read_table, read_tables
from quotemill.sources.versioned import VersionedTable
from tests.helpers import (
    assert_tables_equal,
    parse_utc,
    make_bars_df,
    collect_column,
    get_data_dir,
    make_df,
    collect_dicts,
    run_sql,
    collect_tuples,
)

TODAY = RUN_TIME.date()


def read_csv_files(output: OutputPaths) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes() for path in Path(output.history_csv).glob("*.csv")
    }


def documents(output: OutputPaths) -> list[bytes]:
    return [
        Path(path).read_bytes() for path in (output.summary_json, output.summary_xml)
    ]


def read_reasons_by_ticker(
    spark, output: OutputPaths, report_name: str
) -> dict[str, str]:
    table = VersionedTable(
        spark, f"{output.reports}/{report_name}", "ticker string, reason string"
    )
    return dict(collect_tuples(table.read(), "ticker", "reason"))


@pytest.fixture(scope="module")
def listing(spark, odd_dir):
    return read_tables(spark, odd_dir, "companies", "quote_feed")


@pytest.fixture(scope="module")
def refreshed(spark, odd_dir):
    """Return the expected bars after one uninterrupted refresh, computed by the reference SQL."""
    return spark.createDataFrame(run_sql(history_sql.HISTORY_REFRESH, odd_dir)).drop(
        "origin"
    )


@pytest.fixture(scope="module")
def analysed(spark, odd_dir):
    """Run the daily job and return its output paths and summary."""
    output = inputs.restore_output(spark, odd_dir)
    return output, run_daily_analysis(spark, RUN_TIME, odd_dir, output.root)


@pytest.fixture
def no_joined_documents(monkeypatch):
    """Fail if summary parts are concatenated into one file, which requires a serial copy on most file systems."""
    monkeypatch.setattr(
        files, "write_document", Mock(side_effect=AssertionError("joined"))
    )


def test_summary_joins_refreshed_quotes_and_forecasts_with_news_sentiment(
    spark, odd_dir, analysed, refreshed
):
    _, summary = analysed
    forecasts = with_projection(forecast_prices(refreshed).made()).select(
        "ticker", "next_day", "next_week"
    )
    expected = forecasts.join(get_latest_quotes(refreshed), "ticker")
    assert expected.count() >= 3
    assert_tables_equal(summary.select(expected.columns), expected)
    scores = {
        row["ticker"]: row["score"]
        for row in collect_dicts(run_sql(responses_sql.NEWS_SENTIMENT, odd_dir))
    }
    for row in collect_dicts(summary):
        assert (row["analyzed_at"], row["sentiment"]) == (
            RUN_TIME,
            pytest.approx(scores[row["ticker"]], abs=5.1e-5),
        )


def test_daily_summary_contains_listed_tickers_with_forecasts(spark, odd_dir, listing):
    forecasts = with_projection(
        forecast_prices(inputs.load_bars(spark, odd_dir)).made()
    ).join(listing[0], "ticker")
    columns = ["ticker", "ord", "name", "next_day", "next_week"]
    assert_tables_equal(
        daily_summary(spark, odd_dir).select(columns), forecasts.select(columns)
    )


def test_json_and_xml_contain_summary_in_list_order(spark, analysed):
    output, summary = analysed
    assert list(json.loads(documents(output)[0])) == collect_column(
        summary, "ticker", "ord"
    )
    assert_tables_equal(
        read_summary_json(spark, output.summary_json).drop("list_place"),
        summary.drop("ord"),
    )
    assert_tables_equal(
        read_summary_xml(spark, output.summary_xml), summary.drop("ord")
    )


def test_daily_analysis_publishes_part_files_in_list_order(
    spark, odd_dir, configure, monkeypatch, no_joined_documents
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    output = inputs.restore_output(spark, odd_dir)
    monkeypatch.setattr("quotemill.plans.summary.restore_output", lambda *_: output)
    tickers = collect_column(daily_analysis(spark, odd_dir), "ticker", "ord")
    assert (
        len(tickers) >= 3
        and collect_column(
            read_published_summary(spark, output), "ticker", "list_place"
        )
        == tickers
    )
    part_files = [
        path
        for path in sorted(Path(output.summary_parts).glob("*/xml/part-*"))
        if path.stat().st_size
    ]
    assert [
        company.get("ticker")
        for path in part_files
        for company in ElementTree.parse(path).getroot()
    ] == tickers


def test_each_company_is_published_or_reported_as_skipped_once(
    spark, analysed, listing
):
    output, summary = analysed
    skipped_histories, skipped_forecasts = (
        read_reasons_by_ticker(spark, output, name)
        for name in ("skipped_histories", "skipped_forecasts")
    )
    assert (skipped_histories["BET4.ZB"], skipped_histories["NEW3.ZC"]) == (
        "broken_file",
        "no_data",
    )
    all_tickers = [
        *skipped_histories,
        *skipped_forecasts,
        *collect_column(summary, "ticker", "ord"),
    ]
    assert sorted(all_tickers) == collect_column(listing[0], "ticker", "ticker")
    assert (
        read_reasons_by_ticker(spark, output, "missing_news")["NEW3.ZC"]
        == "never_fetched"
    )


def test_daily_job_is_idempotent(spark, odd_dir, analysed):
    output, _ = analysed
    before = read_csv_files(output), documents(output)
    run_daily_analysis(spark, RUN_TIME, odd_dir, output.root)
    assert (read_csv_files(output), documents(output)) == before


def test_dashboard_reads_from_output_directory(spark, analysed, refreshed):
    output, summary = analysed
    dashboard = read_dashboard(spark, output.root)
    assert collect_column(dashboard, "ticker", "list_place") == collect_column(
        summary, "ticker", "ord"
    )
    latest_bars = get_latest_bars(build_chart_data(refreshed), 1).join(
        summary, "ticker", "left_semi"
    )
    columns = ["ticker", "quote_date", *CHART_INDICATORS]
    assert_tables_equal(
        dashboard.select(columns),
        latest_bars.withColumnRenamed("trade_date", "quote_date").select(columns),
    )


def test_sample_dashboard_shows_latest_refreshed_bar_per_ticker(
    spark, no_joined_documents
):
    sample_dir = get_data_dir("sf0.001")
    dashboard = analysis_to_dashboard(spark, sample_dir)
    bars = spark.createDataFrame(run_sql(history_sql.HISTORY_REFRESH, sample_dir)).drop(
        "origin"
    )
    forecasts = with_projection(forecast_prices(bars).made()).select(
        "ticker", "next_day", "next_week"
    )
    latest_bars = get_latest_bars(build_chart_data(bars), 1).select(
        "ticker", F.col("trade_date").alias("quote_date"), *CHART_INDICATORS
    )
    expected = forecasts.join(latest_bars, "ticker")
    assert not dashboard.isEmpty()
    assert_tables_equal(dashboard.select(expected.columns), expected)


def test_company_page_resolves_duplicate_name_to_first_ticker(
    spark, analysed, refreshed
):
    record, series = read_company_page(spark, analysed[0].root, "Alfa Óleo & Gás")
    assert collect_tuples(record, "heading") == [("Alfa Óleo & Gás (AAA4.ZA)",)]
    assert_tables_equal(
        series, build_chart_data(refreshed.filter("ticker = 'AAA4.ZA'"))
    )
    assert [
        df.count() for df in read_company_page(spark, analysed[0].root, "alfa")
    ] == [0, 0]


def test_returns_one_company_page_per_requested_name(
    spark, odd_dir, analysed, refreshed, caplog, no_joined_documents
):
    pages = company_page(spark, odd_dir)
    first_row_by_name = {
        row["name"]: row for row in reversed(collect_dicts(analysed[1], "ord"))
    }
    expected = [
        (name, row["ticker"], row["close"], row["next_week"])
        for name, row in first_row_by_name.items()
    ]
    assert set(
        collect_tuples(pages, "company_name", "ticker", "quote_close", "next_week")
    ) == set(expected)
    charts = build_chart_data(
        refreshed.filter(
            F.col("ticker").isin([row["ticker"] for row in first_row_by_name.values()])
        )
    )
    assert_tables_equal(pages.select(charts.columns), charts)
    assert "with reason not_found" in caplog.text


def test_company_pages_require_summary_but_not_history(
    spark, tmp_path, analysed, caplog
):
    requests = make_df(spark, "company_name string", [("Alfa Óleo & Gás",)] * 2)
    assert read_company_pages(spark, str(tmp_path), requests).isEmpty()
    assert "There is no summary" in caplog.text
    publish_summary(analysed[1], OutputPaths(str(tmp_path)))
    assert collect_tuples(
        read_company_pages(spark, str(tmp_path), requests), "ticker", "trade_date"
    ) == [("AAA4.ZA", None)]
    assert "with reason no_history" in caplog.text


def test_dashboard_reads_most_recently_published_format(
    spark, tmp_path, analysed, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    (single_file_output, summary), output = analysed, OutputPaths(str(tmp_path))
    publish_summary(summary.limit(1), output)
    publish_parts(summary, output)
    publish_parts(summary.limit(0), output)
    assert_tables_equal(
        read_published_summary(spark, output),
        read_published_summary(spark, single_file_output),
    )
    publish_summary(summary.limit(2), output)
    assert read_dashboard(spark, output.root).count() == 2


@pytest.mark.parametrize("read", [read_dashboard, dashboard_kpis])
def test_dashboard_is_empty_without_summary(spark, tmp_path, caplog, read):
    assert read(spark, str(tmp_path)).count() == 0
    assert "There is no summary" in caplog.text


def test_xml_is_published_when_json_write_fails(tmp_path, analysed):
    output = OutputPaths(str(tmp_path))
    Path(output.summary_json).mkdir()
    with pytest.raises(ExceptionGroup):
        publish_summary(analysed[1], output)
    assert Path(output.summary_xml).is_file()


def test_rerun_completes_interrupted_refresh(spark, odd_dir, listing, refreshed):
    output = inputs.restore_output(spark, odd_dir)
    original_files = read_csv_files(output)
    partial_refresh = save_typed_copy(*listing, TODAY, output)
    history_csv.write_history_folder(
        partial_refresh.bars.filter("ticker in ('AAA3.ZA', '^IDX')"), output.history_csv
    )
    # Simulate partial files left by tasks killed mid-write.
    (Path(output.history_csv) / ".1234.unfinished").write_text(
        "Date,Close\n2030-01-01,1\n2030-0"
    )
    (Path(output.history_store) / "00000002-full").mkdir()
    (Path(output.history_store) / "00000002-full" / "part-0.parquet").write_text("PAR1")

    for _ in range(2):
        refresh_histories(*listing, TODAY, output)
        csv_bars = history_csv.parse_file_bars(
            history_csv.read_history_folder(spark, output.history_csv)
        )
        assert_tables_equal(csv_bars.filter("ticker != 'OLD3.ZA'"), refreshed)
        assert_tables_equal(HistoryStore(spark, output.history_store).read(), refreshed)
    for broken_or_unlisted in ("BET4.ZB", "BLK3.ZA", "NIL3.ZA", "ONE3.ZC", "OLD3.ZA"):
        filename = broken_or_unlisted + history_csv.FILE_SUFFIX
        assert read_csv_files(output)[filename] == original_files[filename]
    assert f"NEW3.ZC{history_csv.FILE_SUFFIX}" not in read_csv_files(output)


def test_history_store_retains_bars_when_csv_is_corrupted(spark, tmp_path, listing):
    output = OutputPaths(str(tmp_path))
    first_run = refresh_histories(*listing, TODAY, output)
    (Path(output.history_csv) / "AAA3.ZA_historico.csv").write_text("")
    second_run = refresh_histories(*listing, TODAY, output)
    assert ("AAA3.ZA", "broken_file") in collect_tuples(
        second_run.skipped(), "ticker", "reason"
    )
    assert_tables_equal(
        HistoryStore(spark, output.history_store).read(), first_run.bars.drop("origin")
    )


def test_pending_bars_match_with_and_without_broadcast(spark, odd_dir, listing):
    companies, feed = listing
    plan = refresh.plan_refresh(
        companies, refresh.get_stored_states(inputs.load_bars(spark, odd_dir)), TODAY
    )
    assert_tables_equal(
        refresh.select_pending_bars(feed, plan, max_broadcast_tickers=0),
        refresh.select_pending_bars(feed, plan),
    )


def test_merge_feed_is_idempotent(spark, odd_dir, tmp_path, listing):
    store = HistoryStore(spark, str(tmp_path))
    store.save(inputs.load_stored_bars(spark, odd_dir))
    first_merge = merge_feed(store, listing[1]).drop("origin")
    second_merge = merge_feed(store, listing[1])
    assert_tables_equal(second_merge.drop("origin"), first_merge)
    assert set(collect_tuples(second_merge, "origin")) == {("kept",), ("unchanged",)}


def test_scheduled_run_is_idempotent(spark, tmp_path, listing):
    history = AppendOnlyHistory(spark, str(tmp_path))
    run_time = parse_utc("2024-02-27 18:00")
    history.run(*listing, run_time - timedelta(days=3))
    history.run(*listing, run_time)
    before = history.read().toArrow()
    history.run(*listing, run_time)
    assert_tables_equal(history.read(), before)


def test_union_of_clean_and_quarantined_rows_equals_feed(tmp_path, listing):
    feed = listing[1]
    clean, quarantine = validate_feed(
        feed, str(tmp_path / "clean"), str(tmp_path / "quarantine")
    )
    combined = clean.select(feed.columns).union(quarantine.select(feed.columns))
    assert combined.count() == feed.count() and feed.exceptAll(combined).isEmpty()
    assert clean.filter(F.col("trade_date").isNull()).isEmpty()


def test_incremental_indicator_update_matches_full_recompute(spark, tmp_path):
    closes = [10 + i % 13 for i in range(300)]
    corrected = [*closes[:100], None, *closes[101:], 12]
    table = IndicatorTable(spark, str(tmp_path))
    table.rebuild(make_bars_df(spark, closes))
    assert table.update(make_bars_df(spark, corrected)).count() == 50 + 1
    assert table.update(make_bars_df(spark, corrected)).count() == 0
    assert_tables_equal(
        table.read(),
        with_tracked_indicators(
            make_bars_df(spark, corrected).select(*BAR_KEY, "close")
        ),
    )


def test_incremental_update_does_not_sort_unchanged_tickers(
    spark, tmp_path, monkeypatch
):
    table = IndicatorTable(spark, str(tmp_path))
    sort_inputs = []
    table.rebuild(make_bars_df(spark, A=[1, 2], SAME=[1, None], ABSENT=[1, 2]))
    monkeypatch.setattr(
        loads, "spread", lambda df, key: sort_inputs.append(df) or df.repartition(key)
    )
    assert collect_tuples(
        table.update(make_bars_df(spark, A=[1, 3], SAME=[1, None])), "ticker", "close"
    ) == [("A", 3)]
    assert set(collect_tuples(sort_inputs[0], "ticker")) == {("A",)}


def test_incremental_update_of_many_tickers_matches_full_recompute(spark, tmp_path):
    table = IndicatorTable(spark, str(tmp_path))
    table.rebuild(make_bars_df(spark, **{f"T{i}": range(8) for i in range(300)}))
    updated_bars = make_bars_df(
        spark, **{f"T{i}": range(8 + i % 2) for i in range(300)}
    )
    assert table.update(updated_bars).count() == 150
    assert_tables_equal(
        table.read(), with_tracked_indicators(updated_bars.select(*BAR_KEY, "close"))
    )


def test_article_upsert_handles_overlapping_duplicate_and_out_of_order_batches(
    spark, odd_dir, tmp_path
):
    responses = read_table(spark, odd_dir, "news_responses")
    store = ArticleStore(spark, str(tmp_path))
    for batch_filter in (
        "response_id > 50000",
        "response_id < 30000",
        "response_id between 9000 and 60000",
    ) * 2:
        store.upsert(responses.filter(batch_filter))
    assert_tables_equal(store.read(), run_sql(responses_sql.NEWS_STORE_MERGE, odd_dir))
