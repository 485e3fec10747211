"""DuckDB SQL batch queries that compute the expected final results of the streaming jobs."""

from quotemill.plans.inputs_sql import (
    BARS,
    BY_DATE,
    FEED_BARS,
    MENTIONS,
    RESPONSES,
    indicators_cte,
)

_IS_NEWEST = "trade_date = max(trade_date) OVER (PARTITION BY ticker)"

UPSERTED_HISTORY = f"""
    WITH {BARS}, {FEED_BARS}
    FROM feed_bars UNION ALL SELECT *, NULL FROM bars ANTI JOIN feed_bars USING (ticker, trade_date)"""

QUOTE_BOARD = f"""
    WITH {FEED_BARS}
    SELECT ticker, trade_date, seq, close, volume, lag(close) OVER ({BY_DATE}) AS previous_close,
           close - previous_close AS change
    FROM feed_bars QUALIFY {_IS_NEWEST}"""

INDICATOR_BOARD = f"""
    WITH {FEED_BARS}, {indicators_cte("feed_bars")}
    SELECT ticker, trade_date, close, sma_7, sma_14, sma_50, rsi, band_upper, band_lower
    FROM indicators QUALIFY {_IS_NEWEST}"""

NEWS_BURSTS = f"""
    WITH {MENTIONS},
    paused AS (
        SELECT *, epoch(published_at) - lag(epoch(published_at)) OVER (PARTITION BY ticker ORDER BY published_at)
                  AS pause
        FROM mentions WHERE published_at IS NOT NULL)
    SELECT ticker, min(published_at) AS burst_start, max(published_at) AS burst_end, count(*) AS mentions,
           count(DISTINCT source_name) AS outlets
    FROM (SELECT *, count(*) FILTER (pause > 86400) OVER (PARTITION BY ticker ORDER BY published_at) AS burst
          FROM paused)
    GROUP BY ticker, burst HAVING count(*) >= 3"""

FIRST_QUOTES = f"""
    WITH {MENTIONS}
    SELECT article_id, ticker, published_at, seq, fetched_at, close
    FROM mentions JOIN quote_feed USING (ticker)
    WHERE isfinite(close) AND epoch(fetched_at) - epoch(bar_ts) BETWEEN 0 AND 86400
      AND epoch(fetched_at) - epoch(published_at) BETWEEN 0 AND 86400
    QUALIFY row_number() OVER (PARTITION BY article_id, ticker ORDER BY fetched_at, seq DESC) = 1"""

HOURLY_RESPONSES = f"""
    WITH {RESPONSES}
    SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start,
           count(DISTINCT response_id) AS responses, count(*) FILTER (NOT usable) AS rejected,
           count(pos) AS articles, count(*) FILTER (title <> '') AS titled
    FROM responses LEFT JOIN (SELECT response_id, pos, title FROM returned) USING (response_id)
    GROUP BY hour_start"""
