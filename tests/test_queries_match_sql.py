"""Check that every query expressible in SQL returns the same rows as its DuckDB reference query."""

import pytest

from quotemill.plans import (
    archive,
    archive_sql,
    forecasts,
    forecasts_sql,
    history,
    history_sql,
    indicators,
    indicators_sql,
    inputs,
    market,
    market_sql,
    responses,
    responses_sql,
    streams,
    streams_sql,
    summary,
    summary_sql,
)
from tests.helpers import assert_tables_equal, run_sql

EXPECTED = {
    inputs.load_companies: history_sql.COMPANIES,
    summary.summary_json_scan: summary_sql.SUMMARY_JSON_SCAN,
    summary.summary_json_publish: summary_sql.LISTED_RECORDS,
    summary.summary_xml_publish: summary_sql.CURRENT_RECORDS,
    summary.summary_json_parts: summary_sql.CURRENT_RECORDS,
    summary.summary_xml_parts: summary_sql.CURRENT_RECORDS,
    summary.dashboard_kpis: summary_sql.DASHBOARD_KPIS,
    summary.dashboard_chart: summary_sql.DASHBOARD_CHART,
    summary.dashboard_company_view: summary_sql.DASHBOARD_COMPANY_VIEW,
    summary.company_list: summary_sql.COMPANY_LIST,
    summary.company_lookup: summary_sql.COMPANY_LOOKUP,
    summary.archived_labels: summary_sql.ARCHIVED_LABELS,
    summary.archived_deltas: summary_sql.ARCHIVED_DELTAS,
    summary.archived_texts: summary_sql.ARCHIVED_TEXTS,
    summary.stock_screen: summary_sql.STOCK_SCREEN,
    summary.forecast_track_record: summary_sql.FORECAST_TRACK_RECORD,
    summary.sentiment_label_changes: summary_sql.SENTIMENT_LABEL_CHANGES,
    history.history_refresh: history_sql.HISTORY_REFRESH,
    history.history_backfill: history_sql.HISTORY_BACKFILL,
    history.history_refresh_restart: history_sql.HISTORY_STATUS,
    history.history_daily_runs: history_sql.HISTORY_DAILY_RUNS,
    history.refresh_plan: history_sql.REFRESH_PLAN,
    history.quotes_backfill: history_sql.QUOTES_BACKFILL,
    history.quotes_incremental: history_sql.QUOTES_INCREMENTAL,
    history.history_upsert: history_sql.HISTORY_UPSERT,
    history.history_store_write: history_sql.STORED_BARS,
    history.history_store_lookup: history_sql.HISTORY_STORE_LOOKUP,
    history.history_csv_scan: history_sql.FILE_BARS,
    history.history_csv_sink: history_sql.STORED_BARS,
    history.history_file_audit: history_sql.HISTORY_FILE_AUDIT,
    history.history_copy_check: history_sql.HISTORY_COPY_CHECK,
    history.missed_corrections: history_sql.MISSED_CORRECTIONS,
    history.history_gaps: history_sql.HISTORY_GAPS,
    history.feed_validation: history_sql.FEED_VALIDATION,
    history.feed_trade_dates: history_sql.FEED_TRADE_DATES,
    history.bar_versions: history_sql.BAR_VERSIONS,
    history.last_stored_date: history_sql.LAST_STORED_DATE,
    history.latest_quote: history_sql.LATEST_QUOTE,
    history.history_sorted: history_sql.STORED_BARS,
    history.last_n_bars: history_sql.LAST_N_BARS,
    history.quote_rounding: history_sql.QUOTE_ROUNDING,
    history.adjusted_history: history_sql.ADJUSTED_HISTORY,
    history.period_bars: history_sql.PERIOD_BARS,
    indicators.moving_averages: indicators_sql.MOVING_AVERAGES,
    indicators.price_change: indicators_sql.PRICE_CHANGE,
    indicators.avg_gain_loss: indicators_sql.AVG_GAIN_LOSS,
    indicators.relative_strength: indicators_sql.RELATIVE_STRENGTH,
    indicators.rolling_std: indicators_sql.ROLLING_STD,
    indicators.bollinger_bands: indicators_sql.BOLLINGER_BANDS,
    indicators.smoothed_indicators: indicators_sql.SMOOTHED_INDICATORS,
    indicators.indicators_incremental: indicators_sql.INDICATORS_INCREMENTAL,
    indicators.band_breakouts: indicators_sql.BAND_BREAKOUTS,
    indicators.sma_crossovers: indicators_sql.SMA_CROSSOVERS,
    indicators.rsi_episodes: indicators_sql.RSI_EPISODES,
    indicators.signal_forward_returns: indicators_sql.SIGNAL_FORWARD_RETURNS,
    market.risk_profile: market_sql.RISK_PROFILE,
    market.market_breadth: market_sql.MARKET_BREADTH,
    market.top_movers: market_sql.TOP_MOVERS,
    market.market_beta: market_sql.MARKET_BETA,
    responses.news_json_scan: responses_sql.NEWS_JSON_SCAN,
    responses.news_sentiment: responses_sql.NEWS_SENTIMENT,
    responses.news_fetch_health: responses_sql.NEWS_FETCH_HEALTH,
    responses.news_store_merge: responses_sql.NEWS_STORE_MERGE,
    archive.news_match: archive_sql.NEWS_MATCH,
    archive.latest_headlines: archive_sql.LATEST_HEADLINES,
    archive.headline_sentiment: archive_sql.HEADLINE_SENTIMENT,
    archive.archive_sentiment: archive_sql.ARCHIVE_SENTIMENT,
    archive.daily_sentiment: archive_sql.DAILY_SENTIMENT,
    archive.sentiment_at_bars: archive_sql.SENTIMENT_AT_BARS,
    archive.sentiment_return_link: archive_sql.SENTIMENT_RETURN_LINK,
    archive.volume_spike_news: archive_sql.VOLUME_SPIKE_NEWS,
    archive.co_mention_correlation: archive_sql.CO_MENTION_CORRELATION,
    archive.co_mention_groups: archive_sql.CO_MENTION_GROUPS,
    archive.source_tone: archive_sql.SOURCE_TONE,
    forecasts.complete_rows: forecasts_sql.COMPLETE_ROWS,
    forecasts.model_features: forecasts_sql.MODEL_FEATURES,
    forecasts.min_history_gate: forecasts_sql.MIN_HISTORY_GATE,
    forecasts.next_close_target: forecasts_sql.NEXT_CLOSE_TARGET,
    forecasts.training_matrix: forecasts_sql.TRAINING_MATRIX,
    forecasts.scoring_row: forecasts_sql.SCORING_ROW,
    forecasts.model_readiness: forecasts_sql.MODEL_READINESS,
    forecasts.linear_baseline: forecasts_sql.LINEAR_BASELINE,
    forecasts.weekly_projection: forecasts_sql.WEEKLY_PROJECTION,
    streams.stream_history_upsert: streams_sql.UPSERTED_HISTORY,
    streams.stream_latest_quote: streams_sql.QUOTE_BOARD,
    streams.stream_indicators: streams_sql.INDICATOR_BOARD,
    streams.stream_news_sentiment: archive_sql.NEWEST_SENTIMENT,
    streams.stream_news_bursts: streams_sql.NEWS_BURSTS,
    streams.stream_news_quote_join: streams_sql.FIRST_QUOTES,
    streams.stream_response_ingest: streams_sql.HOURLY_RESPONSES,
}


def test_every_reference_query_returns_rows_on_edge_case_data(odd_dir):
    assert [
        query.__name__
        for query, sql in EXPECTED.items()
        if not len(run_sql(sql, odd_dir))
    ] == []


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, data_dir, query):
    assert_tables_equal(query(spark, data_dir), run_sql(EXPECTED[query], data_dir))
