"""Tests for indicators, model features and chart data, using price histories that can be verified by hand."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.models import features
from quotemill.operators import indicators
from quotemill.operators.dashboard import build_chart_data
from tests.helpers import (
    make_bars_df,
    collect_column,
    bar_date,
    collect_dicts,
    collect_tuples,
)


def test_indicators_are_null_until_window_is_full(spark):
    rows = collect_dicts(
        indicators.with_tracked_indicators(make_bars_df(spark, range(1, 64))),
        "trade_date",
    )
    assert [row["sma_7"] for row in rows[5:7]] == [None, 4]
    assert [(row["sma_14"], row["rsi"]) for row in rows[12:14]] == [
        (None, None),
        (7.5, 100),
    ]
    assert rows[18]["band_upper"] is None
    assert (rows[19]["band_upper"], rows[19]["band_lower"]) == pytest.approx(
        (22.332160, -1.332160)
    )


def test_rsi_is_zero_with_only_losses_and_uses_simple_averages(spark):
    assert collect_column(
        indicators.with_rsi(make_bars_df(spark, range(20, 0, -1))), "rsi"
    )[12:15] == [None, 0, 0]
    oscillating_closes = np.cumsum([10] + [2, -1] * 7).tolist()
    assert collect_column(
        indicators.with_rsi(make_bars_df(spark, oscillating_closes)), "rsi"
    )[13:] == pytest.approx([70, 200 / 3])


def test_constant_close_has_null_rsi_and_exactly_zero_stddev(spark):
    flat_bars = make_bars_df(spark, [1e9] + [0.1] * 70)
    assert set(
        collect_column(indicators.with_bollinger_bands(flat_bars), "std_20")[20:]
    ) == {0}
    assert set(collect_column(indicators.with_rsi(flat_bars), "rsi")[15:]) == {None}


def test_null_close_propagates_to_moving_averages_but_not_rsi(spark):
    closes = [None if close == 20 else close for close in range(1, 41)]
    rows = collect_dicts(
        features.with_model_indicators(make_bars_df(spark, closes)), "trade_date"
    )[13:]
    assert [row["trade_date"] for row in rows if row["sma_7"] is None] == [
        bar_date(i) for i in range(20, 27)
    ]
    assert [row["trade_date"] for row in rows if row["sma_14"] is None] == [
        bar_date(i) for i in range(20, 34)
    ]
    assert {row["rsi"] for row in rows} == {100}


def test_training_requires_at_least_63_bars(spark):
    training_df = features.training_rows(
        make_bars_df(spark, LONG=range(1, 64), SHORT=range(1, 63))
    )
    assert collect_tuples(training_df.groupBy("ticker").count(), "ticker", "count") == [
        ("LONG", 49)
    ]


def test_target_skips_dropped_bars(spark):
    closes = [*range(1, 21), *[20] * 15, 21]
    labeled_df = features.with_target(
        features.build_features(make_bars_df(spark, closes))
    )
    assert collect_tuples(labeled_df, "trade_date", "target", "target_date")[-2:] == [
        (bar_date(33), 21, bar_date(36)),
        (bar_date(36), None, None),
    ]


def test_chart_history_is_truncated_before_computing_indicators(spark):
    rows = collect_dicts(
        build_chart_data(make_bars_df(spark, range(1, 401))), "trade_date"
    )
    assert (len(rows), rows[0]["close"]) == (365, 36)
    assert sum(row["band_upper"] is None for row in rows) == 19
    assert [row["sma_50"] for row in rows[48:50]] == [None, 60.5]


def test_smoothed_rsi_starts_at_15th_non_null_close(spark):
    rows = collect_dicts(
        indicators.compute_smoothed_indicators(
            make_bars_df(spark, [10, None, *range(23, 37)])
        ),
        "trade_date",
    )
    assert [row["ema_12"] for row in rows[:2]] == pytest.approx([10, 12])
    assert [row["smoothed_rsi"] for row in rows[13:]] == [None, 100]


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.one_of(st.integers(0, 4), st.integers(0, 10_000)), min_size=21, max_size=60
    ),
    st.integers(0, 90),
)
def test_indicators_match_pandas(spark, closes, null_index):
    closes = [None if i == null_index else close for i, close in enumerate(closes)]
    actual = (
        indicators.with_tracked_indicators(make_bars_df(spark, closes))
        .toPandas()
        .sort_values("trade_date")
    )
    close = pd.Series(closes, dtype=float)
    change = close.diff().fillna(0)
    expected_rsi = (
        100 * change.clip(lower=0).rolling(14).sum() / change.abs().rolling(14).sum()
    )
    np.testing.assert_allclose(actual["sma_14"], close.rolling(14).mean(), atol=1e-9)
    np.testing.assert_allclose(
        actual["band_upper"],
        close.rolling(20).mean() + 2 * close.rolling(20).std(),
        atol=1e-3,
    )
    np.testing.assert_allclose(actual["rsi"], expected_rsi, atol=1e-9)
