"""DuckDB reference SQL for the news archive queries."""

from quotemill.plans.inputs_sql import (
    BARS,
    BY_DATE,
    MENTIONS,
    PUBLISHED_SCORE,
    RETURNS,
    TOKENS,
    label,
    scores_cte,
    utc_date,
)

_SCORED_MENTIONS = f"{MENTIONS}, {scores_cte('mentions')}"

_CO_MENTION_LINKS = f"""{MENTIONS},
    links AS (
        SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS shared_articles
        FROM mentions a JOIN mentions b ON a.article_id = b.article_id AND a.ticker <> b.ticker
        GROUP BY ALL HAVING count(*) >= 3)"""


def _correlation(x: str, y: str, min_pairs: int) -> str:
    is_defined = f"count({x}) >= {min_pairs} AND max({x}) - min({x}) >= 1e-9 AND max({y}) - min({y}) >= 1e-9"
    return f"CASE WHEN {is_defined} THEN corr({x}, {y}) END"


NEWS_MATCH = f"WITH {MENTIONS} SELECT article_id, ticker, in_title, in_content, published_at FROM mentions"

LATEST_HEADLINES = f"""
    WITH {MENTIONS}
    SELECT ticker, CAST(place AS INT) AS place, article_id, published_at, title FROM newest WHERE title <> ''"""

HEADLINE_SENTIMENT = f"""
    WITH {scores_cte("articles")} SELECT DISTINCT article_id, compound FROM articles JOIN scores USING (title)"""

ARCHIVE_SENTIMENT = f"""
    WITH {_SCORED_MENTIONS}
    SELECT ticker, (SELECT count(*) FROM mentions WHERE mentions.ticker = companies.ticker) AS mentions,
           count(compound) AS headlines, coalesce(avg(compound), 0) AS score, {label(PUBLISHED_SCORE)} AS label
    FROM companies LEFT JOIN newest USING (ticker) LEFT JOIN scores USING (title) GROUP BY companies.ticker"""

NEWEST_SENTIMENT = f"""
    WITH {_SCORED_MENTIONS}
    SELECT ticker, max(published_at) AS newest_at, count(compound) AS headlines, coalesce(avg(compound), 0) AS score
    FROM newest LEFT JOIN scores USING (title) GROUP BY ticker"""

DAILY_SENTIMENT = f"""
    WITH {_SCORED_MENTIONS},
    dated AS (
        SELECT ticker, {utc_date("published_at")} AS news_date, compound FROM mentions JOIN scores USING (title)
        WHERE published_at IS NOT NULL)
    SELECT days.*, count(*) AS headlines_7d, avg(compound) AS score_7d
    FROM (SELECT ticker, news_date, count(*) AS headlines, avg(compound) AS score FROM dated GROUP BY ALL) AS days
    JOIN dated ON dated.ticker = days.ticker AND dated.news_date BETWEEN days.news_date - 6 AND days.news_date
    GROUP BY ALL"""

SENTIMENT_AT_BARS = f"""
    WITH {BARS}, {_SCORED_MENTIONS},
    known AS (
        SELECT bars.ticker, trade_date, published_at, compound
        FROM bars
        LEFT JOIN (SELECT *, {utc_date("published_at")} AS news_date FROM mentions LEFT JOIN scores USING (title)) m
          ON m.ticker = bars.ticker AND news_date < trade_date
        QUALIFY row_number() OVER (PARTITION BY bars.ticker, trade_date ORDER BY published_at DESC, article_id) <= 20)
    SELECT ticker, trade_date, max(published_at) AS newest_at, count(compound) AS headlines,
           coalesce(avg(compound), 0) AS score
    FROM known GROUP BY ALL"""

SENTIMENT_RETURN_LINK = f"""
    WITH {RETURNS}
    SELECT news.ticker, count(*) AS pairs, avg(score) AS mean_score, avg(day_return) AS mean_return,
           {_correlation("score", "day_return", 3)} AS correlation
    FROM ({DAILY_SENTIMENT}) news ASOF JOIN returns ON returns.ticker = news.ticker AND news_date < trade_date
    WHERE trade_date - news_date <= 7 AND day_return IS NOT NULL GROUP BY news.ticker"""

VOLUME_SPIKE_NEWS = f"""
    WITH {BARS}, {MENTIONS},
    spikes AS (
        SELECT ticker, trade_date, volume, volume / avg(volume) OVER w AS volume_ratio FROM bars
        WINDOW w AS ({BY_DATE} ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
        QUALIFY count(volume) OVER w = 20 AND sum(volume) OVER w > 0
            AND CAST(volume AS HUGEINT) * 20 > 3 * sum(volume) OVER w)
    SELECT spikes.*, count(article_id) AS mentions,
           first(article_id ORDER BY published_at DESC, article_id) AS article_id
    FROM spikes LEFT JOIN mentions
      ON mentions.ticker = spikes.ticker AND {utc_date("published_at")} BETWEEN trade_date - 1 AND trade_date
    GROUP BY ALL"""

CO_MENTION_CORRELATION = f"""
    WITH {RETURNS}, {_CO_MENTION_LINKS},
    days AS (
        SELECT ticker_a, ticker_b, a.day_return AS x, b.day_return AS y
        FROM links JOIN returns a ON a.ticker = ticker_a
        JOIN returns b ON b.ticker = ticker_b AND b.trade_date = a.trade_date
        WHERE x IS NOT NULL AND y IS NOT NULL)
    SELECT ticker_a, ticker_b, shared_articles, count(x) AS shared_days, {_correlation("x", "y", 20)} AS correlation
    FROM links LEFT JOIN days USING (ticker_a, ticker_b) WHERE ticker_a < ticker_b GROUP BY ALL"""

CO_MENTION_GROUPS = f"""
    WITH RECURSIVE {_CO_MENTION_LINKS},
    reached AS (
        SELECT ticker, ticker AS other FROM companies
        UNION SELECT ticker, ticker_b FROM reached JOIN links ON ticker_a = other)
    SELECT ticker, min(other) AS group_ticker, count(*) AS group_size,
           (SELECT count(*) FROM links WHERE ticker_a = ticker) AS links
    FROM reached GROUP BY ticker"""

SOURCE_TONE = f"""
    WITH {MENTIONS}, {scores_cte("portuguese")},
    dated AS (
        SELECT source_name, CAST(date_trunc('month', {utc_date("published_at")}) AS DATE) AS month_start, compound
        FROM portuguese JOIN scores USING (title) WHERE source_name IS NOT NULL AND published_at IS NOT NULL)
    SELECT source_name, month_start, count(*) AS headlines, count(*) FILTER (compound > 0.15) AS positive,
           count(*) FILTER (compound < -0.15) AS negative, avg(compound) AS score, avg(compound - usual) AS lean
    FROM (SELECT *, avg(compound) OVER (PARTITION BY month_start) AS usual FROM dated) GROUP BY ALL"""

ALL_UNSCORED_WORDS = f"""
    WITH {MENTIONS}
    SELECT token, count(*) AS occurrences
    FROM (SELECT lower(unnest({TOKENS})) AS token FROM portuguese) ANTI JOIN lexicon USING (token) GROUP BY token"""
