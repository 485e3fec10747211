"""DuckDB SQL reference queries for market analytics, including exact baselines for the approximate queries."""

from quotemill.plans.inputs_sql import RETURNS, trailing_window

DAILY_RETURNS = f"WITH {RETURNS} SELECT ticker, trade_date, day_return FROM returns WHERE day_return IS NOT NULL"

RISK_PROFILE = f"""
    WITH grown AS (
        SELECT *, CAST(year(trade_date) AS INT) AS year,
               product(1 + day_return) OVER (PARTITION BY ticker, year(trade_date) ORDER BY trade_date) AS worth
        FROM ({DAILY_RETURNS}))
    SELECT ticker, year, count(*) AS observations, last(worth ORDER BY trade_date) - 1 AS total_return,
           stddev_samp(day_return) * sqrt(252) AS volatility, max(1 - worth / greatest(peak, 1)) AS max_drawdown
    FROM (SELECT *, max(worth) OVER (PARTITION BY ticker, year ORDER BY trade_date) AS peak FROM grown)
    GROUP BY ticker, year"""

MARKET_BREADTH = f"""
    WITH {RETURNS}
    SELECT trade_date, count(*) AS tickers, count(*) FILTER (day_return > 1e-9) AS advancers,
           count(*) FILTER (day_return < -1e-9) AS decliners, count(*) FILTER (is_above) AS above_sma_50,
           avg(day_return) AS mean_return,
           100 * product(1 + coalesce(avg(day_return), 0)) OVER (ORDER BY trade_date) AS index_level
    FROM (SELECT *, count(close) OVER w = 50 AND close - avg(close) OVER w > 1e-9 AS is_above
          FROM returns WINDOW w AS {trailing_window(50)})
    GROUP BY trade_date"""

TOP_MOVERS = f"""
    SELECT trade_date, if(day_return > 0, 'gain', 'loss') AS side,
           CAST(row_number() OVER (PARTITION BY trade_date, side ORDER BY abs(round(day_return, 9)) DESC, ticker)
                AS INT) AS place,
           ticker, name, day_return
    FROM ({DAILY_RETURNS}) JOIN companies USING (ticker) WHERE round(day_return, 9) <> 0 QUALIFY place <= 10"""

MARKET_BETA = f"""
    SELECT ticker, trade_date,
           if(max(market) OVER w - min(market) OVER w < 1e-9, NULL, regr_slope(day_return, market) OVER w) AS beta,
           if(beta IS NULL, NULL, regr_intercept(day_return, market) OVER w) AS alpha,
           if(beta IS NULL OR max(day_return) OVER w - min(day_return) OVER w < 1e-9, NULL,
              corr(day_return, market) OVER w) AS correlation
    FROM (SELECT *, avg(day_return) OVER (PARTITION BY trade_date) AS market FROM ({DAILY_RETURNS}))
    WINDOW w AS {trailing_window(50)} QUALIFY count(*) OVER w = 50"""

ALL_CORRELATED_PEERS = f"""
    WITH centred AS (
        SELECT *, CAST(date_trunc('quarter', trade_date) AS DATE) AS quarter_start,
               (day_return - avg(day_return) OVER w) / sqrt(var_pop(day_return) OVER w * count(*) OVER w) AS part
        FROM ({DAILY_RETURNS}) WINDOW w AS (PARTITION BY ticker, date_trunc('quarter', trade_date))
        QUALIFY count(*) OVER w >= 40 AND max(day_return) OVER w - min(day_return) OVER w > 1e-9)
    SELECT a.quarter_start, a.ticker AS ticker_a, b.ticker AS ticker_b, sum(a.part * b.part) AS similarity
    FROM centred a JOIN centred b ON a.trade_date = b.trade_date AND a.ticker < b.ticker
    GROUP BY ALL HAVING similarity >= 0.85"""

TICKER_TRAITS = f"""
    WITH {RETURNS}
    SELECT ticker, avg(day_return) AS mean_return, stddev_samp(day_return) AS std_return,
           avg(ln(1 + volume)) AS log_volume
    FROM returns WHERE day_return IS NOT NULL AND volume >= 0 GROUP BY ticker HAVING count(*) >= 50"""
