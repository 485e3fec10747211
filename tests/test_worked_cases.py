"""Test queries on small synthetic tables against hand-calculated results."""

import json
import math
from datetime import date

import pytest

from quotemill.plans import archive, history, indicators, market, summary
from tests.helpers import (
    parse_utc,
    make_bar_rows,
    bar_date,
    collect_dicts,
    collect_tuples,
)
from tests.odd_tables import write_tables


@pytest.fixture
def stored(spark, tmp_path):
    """Return a helper that writes bars to the price_history table, along with any additional tables."""

    def write(bars: list[tuple], **tables: list) -> str:
        return write_tables(
            tmp_path,
            price_history=[(row_id, *bar) for row_id, bar in enumerate(bars)],
            **tables,
        )

    return write


def make_bar(
    trade_date: date, close, dividends=0.0, split=0.0, ticker: str = "A"
) -> tuple:
    return ticker, trade_date, close, close, close, close, 100, dividends, split


def approx_rows(rows: list[tuple]) -> list:
    return [pytest.approx(row) for row in rows]


def test_history_is_grouped_by_ticker_and_sorted_by_date(spark, stored):
    bars = [
        make_bar(bar_date(i * 7 % 30 + 1), 1, ticker=ticker)
        for i in range(30)
        for ticker in "QWERTYUIOPASDFG"
    ]
    rows = collect_dicts(history.history_sorted(spark, stored(bars)))
    assert [row["trade_date"] for row in rows] == [
        bar_date(day) for day in range(1, 31)
    ] * 15
    assert all(
        row["ticker"] == rows[i - i % 30]["ticker"] for i, row in enumerate(rows)
    )


def test_bars_are_back_adjusted_for_splits_and_dividends(spark, stored):
    bars = [
        make_bar(bar_date(1), 40),
        make_bar(bar_date(2), 20, split=2),
        make_bar(bar_date(3), 18, dividends=2),
        make_bar(bar_date(4), 19, dividends=99),
    ]
    adjusted = collect_tuples(
        history.adjusted_history(spark, stored(bars)),
        "price_factor",
        "adj_close",
        "adj_volume",
    )
    assert adjusted == approx_rows(
        [(0.45, 18, 200), (0.9, 18, 100), (1, 18, 100), (1, 19, 100)]
    )


def test_period_bars_handle_week_spanning_two_months(spark, stored):
    bars = [
        ("A", date(2024, 1, 30), None, 12, 9, 11, 10, 0, 0),
        ("A", date(2024, 1, 31), 11, 15, 10, 14, None, 0, 0),
        ("A", date(2024, 2, 1), 14, 14, 7, None, 5, 0, 0),
    ]
    periods = history.period_bars(spark, stored(bars))
    assert collect_tuples(periods, *periods.columns[1:]) == [
        ("month", date(2024, 1, 1), 2, 11, 15, 9, 14, 10),
        ("month", date(2024, 2, 1), 1, 14, 14, 7, None, 5),
        ("week", date(2024, 1, 29), 3, 11, 15, 7, 14, 15),
    ]


def test_gaps_count_only_trading_sessions_on_same_exchange(spark, stored):
    days_by_ticker = {"A.X": [2, 6], "B.X": [1, 2, 3, 5, 6, 7], "C.Y": [2, 4, 6]}
    gaps = history.history_gaps(
        spark,
        stored(
            [
                make_bar(bar_date(day), 1, ticker=ticker)
                for ticker in days_by_ticker
                for day in days_by_ticker[ticker]
            ]
        ),
    )
    assert collect_tuples(gaps, *gaps.columns) == [
        ("A.X", bar_date(2), bar_date(6), "X", 2)
    ]


def test_beta_is_two_when_only_other_ticker_is_flat(spark, stored):
    bars = make_bar_rows([10 + i % 3 for i in range(51)]) + make_bar_rows([5] * 51, "B")
    betas = market.market_beta(spark, stored(bars))
    assert set(collect_tuples(betas, "trade_date")) == {(bar_date(51),)}
    assert collect_tuples(
        betas, "ticker", "beta", "alpha", "correlation"
    ) == approx_rows([("A", 2, 0, 1), ("B", 0, 0, None)])


def test_risk_profile_rebases_to_one_each_year(spark, stored):
    bars = [
        make_bar(bar_date(day), close)
        for day, close in enumerate([125, 100, 120, 90], start=-1)
    ]
    risk = market.risk_profile(spark, stored(bars))
    expected = [
        (2022, 1, -0.2, None, 0.2),
        (2023, 2, -0.1, 0.45 / math.sqrt(2) * math.sqrt(252), 0.25),
    ]
    assert collect_tuples(risk, *risk.columns[1:]) == approx_rows(expected)


def test_initial_sma_direction_is_not_a_crossover(spark, stored):
    crossovers = indicators.sma_crossovers(
        spark, stored(make_bar_rows([10] * 50 + [11, 9, 8, 10, 15]))
    )
    assert collect_tuples(crossovers, "trade_date", "direction") == [
        (bar_date(53), "down"),
        (bar_date(55), "up"),
    ]
    assert collect_tuples(crossovers, "sma_21", "sma_50") == approx_rows(
        [(10 - 2 / 21, 10 - 2 / 50), (10 + 3 / 21, 10 + 3 / 50)]
    )


def test_forward_returns_exclude_windows_spanning_a_split(spark, stored):
    bars = [*make_bar_rows([10] * 20 + [20, 22]), make_bar(bar_date(23), 11, split=2)]
    forward_returns = indicators.signal_forward_returns(spark, stored(bars)).filter(
        "signal in ('any_bar', 'band_upper')"
    )
    expected = [
        ("any_bar", 1, 21, 1.1 / 21, 2 / 21),
        ("any_bar", 7, 15, 2.2 / 15, 2 / 15),
    ]
    expected += [("band_upper", 1, 1, 0.1, 1)]
    assert collect_tuples(
        forward_returns, "signal", "horizon", "cases", "mean_return", "up_share"
    ) == approx_rows(expected)


def test_sentiment_uses_only_news_published_before_trade_date(spark, stored):
    headlines = {
        "2023-01-01 23:59": "Alfa sobe",
        "2023-01-02 00:00": "Alfa anuncia",
        "2023-01-03 08:00": "Alfa sobe",
    }
    articles = [
        {
            "article_id": article_id,
            "language": "pt",
            "published_at": parse_utc(timestamp),
            "title": title,
        }
        for article_id, (timestamp, title) in enumerate(headlines.items())
    ]
    tables = {
        "articles": articles,
        "companies": [("A", "Alfa", 1)],
        "lexicon": [("sobe", "valence", 1.0)],
    }
    sentiment = archive.sentiment_at_bars(
        spark, stored(make_bar_rows([1, 1, 1]), **tables)
    )
    assert collect_tuples(sentiment, "trade_date", "headlines", "score") == [
        (bar_date(1), 0, 0),
        (bar_date(2), 1, 0.25),
        (bar_date(3), 2, 0.125),
    ]


def test_latest_forecast_per_day_is_evaluated_against_subsequent_closes(spark, stored):
    def make_summary_json(analysis_time: str, next_day: float, next_week: float) -> str:
        record = {
            "data_analise": f"{bar_date(1)} {analysis_time}",
            "ultima_cotacao": {"data": str(bar_date(1)), "fechamento": 10},
        }
        return json.dumps(
            {
                "A": record
                | {
                    "previsoes_ia": {
                        "proximo_dia": next_day,
                        "proxima_semana": next_week,
                    }
                }
            }
        )

    bars = [
        make_bar(bar_date(1), 10),
        make_bar(bar_date(3), 12),
        make_bar(bar_date(7), 50),
        make_bar(bar_date(9), 7),
    ]
    documents = [
        (1, make_summary_json("19:00:00", 11, 17)),
        (2, make_summary_json("18:00:00", 99, 99)),
    ]
    metrics = summary.forecast_track_record(
        spark, stored(bars, summary_files=documents)
    )
    assert collect_tuples(metrics, *metrics.columns[1:]) == [
        ("day", 1, 1, -1, 2, 1),
        ("week", 1, 10, 10, 3, 0),
    ]
