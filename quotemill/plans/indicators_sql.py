"""DuckDB SQL reference queries for technical indicators."""

from quotemill.plans.inputs_sql import (
    BARS,
    BY_DATE,
    FEED_BARS,
    indicators_cte,
    trailing_window,
)

_INDICATORS = f"{BARS}, {indicators_cte('bars')}"

_SIGNALS = f"""{_INDICATORS},
    states AS (
        SELECT *,
               CASE WHEN close - band_upper > 1e-9 THEN 'upper' WHEN band_lower - close > 1e-9 THEN 'lower' END AS side,
               CASE WHEN sma_21 - sma_50 > 1e-9 THEN 'up' WHEN sma_50 - sma_21 > 1e-9 THEN 'down' END AS direction,
               CASE WHEN rsi - 70 > 1e-9 THEN 'overbought' WHEN 30 - rsi > 1e-9 THEN 'oversold' END AS zone,
               bar = max(bar) OVER (PARTITION BY ticker) AS is_newest
        FROM indicators),
    breakouts AS (
        SELECT ticker, trade_date, side, close, if(side = 'upper', band_upper, band_lower) AS band FROM states
        QUALIFY side IS NOT NULL AND side IS DISTINCT FROM lag(side) OVER ({BY_DATE})),
    crossovers AS (
        SELECT ticker, trade_date, direction, close, sma_21, sma_50 FROM states WHERE direction IS NOT NULL
        QUALIFY direction <> lag(direction) OVER ({BY_DATE})),
    episodes AS (
        SELECT ticker, min(trade_date) AS start_date, max(trade_date) AS end_date, zone, count(*) AS bars,
               if(zone = 'overbought', max(rsi), min(rsi)) AS extreme_rsi, bool_or(is_newest) AS ongoing
        FROM (SELECT *, bar - row_number() OVER (PARTITION BY ticker, zone ORDER BY bar) AS run
              FROM states WHERE zone IS NOT NULL)
        GROUP BY ticker, zone, run)"""


def _select_indicators(columns: str) -> str:
    return f"WITH {_INDICATORS} SELECT ticker, trade_date, {columns} FROM indicators"


MOVING_AVERAGES = _select_indicators("close, sma_7, sma_14, sma_20, sma_21, sma_50")
PRICE_CHANGE = _select_indicators("close, change")
AVG_GAIN_LOSS = _select_indicators("avg_gain, avg_loss")
RELATIVE_STRENGTH = _select_indicators("change, avg_gain, avg_loss, rsi")
ROLLING_STD = _select_indicators("close, std_20")
BOLLINGER_BANDS = _select_indicators("close, sma_20, std_20, band_upper, band_lower")

BAND_BREAKOUTS = f"WITH {_SIGNALS} FROM breakouts"
SMA_CROSSOVERS = f"WITH {_SIGNALS} FROM crossovers"
RSI_EPISODES = f"WITH {_SIGNALS} FROM episodes"

SIGNAL_FORWARD_RETURNS = f"""
    WITH {_SIGNALS},
    signals AS (
        SELECT ticker, trade_date, 'any_bar' AS signal FROM bars
        UNION ALL SELECT ticker, trade_date, 'band_' || side FROM breakouts
        UNION ALL SELECT ticker, trade_date, 'cross_' || direction FROM crossovers
        UNION ALL SELECT ticker, start_date, zone FROM episodes),
    counted AS (SELECT *, count(*) FILTER (stock_splits > 0) OVER ({BY_DATE}) AS splits FROM indicators)
    SELECT signal, horizon, count(*) AS cases, avg(later.close / first.close - 1) AS mean_return,
           stddev_samp(later.close / first.close - 1) AS std_return,
           avg(CAST(later.close > first.close AS INT)) AS up_share
    FROM (SELECT *, unnest([1, 7]) AS horizon FROM signals JOIN counted USING (ticker, trade_date)) AS first
    JOIN counted AS later ON later.ticker = first.ticker AND later.bar = first.bar + horizon
    WHERE first.close > 0 AND later.close > 0 AND later.splits = first.splits
    GROUP BY signal, horizon"""

INDICATORS_INCREMENTAL = f"""
    WITH {BARS}, {FEED_BARS},
    merged AS (
        SELECT ticker, trade_date, if(seq IS NULL, b.close, f.close) AS close,
               seq IS NOT NULL AND (b.ticker IS NULL OR b.close IS DISTINCT FROM f.close) AS touched
        FROM bars b FULL JOIN feed_bars f USING (ticker, trade_date)),
    {indicators_cte("merged")}
    SELECT ticker, trade_date, close, sma_7, sma_14, sma_50, rsi, band_upper, band_lower FROM indicators
    QUALIFY bool_or(touched) OVER {trailing_window(50)}"""

SMOOTHED_INDICATORS = f"""
    WITH RECURSIVE {BARS},
    moves AS MATERIALIZED (
        SELECT *, avg(gain) OVER {trailing_window(14)} AS first_gain, avg(loss) OVER {trailing_window(14)} AS first_loss
        FROM (SELECT ticker, trade_date, close, row_number() OVER w AS bar,
                     greatest(close - lag(close) OVER w, 0) AS gain, greatest(lag(close) OVER w - close, 0) AS loss
              FROM bars WHERE close IS NOT NULL WINDOW w AS ({BY_DATE}))),
    smoothed AS (
        SELECT ticker, trade_date, bar, close AS ema_12, close AS ema_26, 0::DOUBLE AS macd_signal,
               NULL::DOUBLE AS g, NULL::DOUBLE AS l
        FROM moves WHERE bar = 1
        UNION ALL
        SELECT m.ticker, m.trade_date, m.bar, ema_12 + (close - ema_12) * 2 / 13 AS fast,
               ema_26 + (close - ema_26) * 2 / 27 AS slow, macd_signal + (fast - slow - macd_signal) * 2 / 10,
               if(m.bar = 15, first_gain, (13 * g + gain) / 14), if(m.bar = 15, first_loss, (13 * l + loss) / 14)
        FROM smoothed s JOIN moves m ON m.ticker = s.ticker AND m.bar = s.bar + 1)
    SELECT ticker, trade_date, ema_12, ema_26, ema_12 - ema_26 AS macd, macd_signal,
           100 * g / nullif(g + l, 0) AS smoothed_rsi
    FROM smoothed"""
