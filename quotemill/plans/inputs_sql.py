"""Common table expressions (CTEs) and helpers shared by the DuckDB SQL reference queries."""

VALUE_COLUMNS = "open, high, low, close, volume, dividends, stock_splits"
BY_DATE = "PARTITION BY ticker ORDER BY trade_date"


def finite_or_null(expr: str) -> str:
    """Build an expression that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def round_to_cents(expr: str) -> str:
    """Build an expression that rounds a price half-even to two decimal places, matching the published output."""
    return f"(round_even(({expr}) * 100, 0) / 100 + 0.0)"


def label(score: str) -> str:
    """Build an expression that maps a sentiment score to its label."""
    return f"CASE WHEN {score} > 0.15 THEN 'Positivo' WHEN {score} < -0.15 THEN 'Negativo' ELSE 'Neutro' END"


def utc_date(timestamp: str) -> str:
    """Build an expression that converts a timestamp to its UTC date."""
    return f"CAST(timezone('UTC', {timestamp}) AS DATE)"


def parse_date(expr: str) -> str:
    """Build an expression that strictly parses a yyyy-MM-dd date, returning null for invalid input."""
    return rf"CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') THEN try_cast({expr} AS DATE) END"


def trailing_window(window_size: int) -> str:
    """Build a per-ticker window spec over the last `window_size` bars, including the current bar."""
    return f"({BY_DATE} ROWS {window_size - 1} PRECEDING)"


def indicators_cte(source_table: str) -> str:
    """Build the `indicators` CTE, which adds moving averages, Bollinger bands and RSI to the source bars."""
    sma_exprs = ", ".join(
        f"CASE WHEN count(close) OVER {trailing_window(n)} = {n} THEN avg(close) OVER {trailing_window(n)} END AS sma_{n}"
        for n in (7, 14, 20, 21, 50)
    )
    return f"""
    indicators AS (
        SELECT *, sma_20 + 2 * std_20 AS band_upper, sma_20 - 2 * std_20 AS band_lower,
               CASE WHEN avg_loss > 0 THEN 100 - 100 / (1 + avg_gain / avg_loss) WHEN avg_gain > 0 THEN 100 END AS rsi
        FROM (
            SELECT *, {sma_exprs},
                   CASE WHEN count(close) OVER {trailing_window(20)} < 20 THEN NULL
                        WHEN min(close) OVER {trailing_window(20)} = max(close) OVER {trailing_window(20)} THEN 0
                        ELSE stddev_samp(close) OVER {trailing_window(20)} END AS std_20,
                   CASE WHEN bar >= 14 THEN avg(if(change > 0, change, 0)) OVER {trailing_window(14)} END AS avg_gain,
                   CASE WHEN bar >= 14 THEN avg(if(change < 0, -change, 0)) OVER {trailing_window(14)} END AS avg_loss
            FROM (SELECT *, close - lag(close) OVER ({BY_DATE}) AS change, row_number() OVER ({BY_DATE}) AS bar
                  FROM {source_table})))"""


def scores_cte(source_table: str) -> str:
    """Build the `scores` CTE, with a `compound` sentiment score for each distinct non-empty `title` in the source."""
    degree_adjustment = " + ".join(
        f"sign(weight) * if(lag(kind, {offset}) OVER w = 'degree', lag(weight, {offset}) OVER w, 0) * {decay}"
        for offset, decay in ((1, 1), (2, 0.95), (3, 0.9))
    )
    return rf"""
    titles AS (SELECT DISTINCT title FROM {source_table} WHERE title <> ''),
    title_words AS (
        SELECT title, unnest(words) AS word, generate_subscripts(words, 1) AS pos
        FROM (SELECT title, {TOKENS} AS words FROM titles)),
    valences AS (
        SELECT title, kind,
               (weight + if(capitals AND NOT bool_and(capitals) OVER whole, 0.733 * sign(weight), 0) + {degree_adjustment})
               * pow(-0.74, count(*) FILTER (kind = 'negation') OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING))
               * CASE sign(pos - min(pos) FILTER (kind = 'contrast') OVER whole)
                      WHEN -1 THEN 0.5 WHEN 1 THEN 1.5 ELSE 1 END AS valence
        FROM (SELECT *, word = upper(word) AND word <> lower(word) AS capitals FROM title_words)
        LEFT JOIN lexicon ON token = lower(word)
        WINDOW w AS (PARTITION BY title ORDER BY pos), whole AS (PARTITION BY title)),
    scores AS (
        SELECT title, if(abs(total) >= 1e-9, round(s / sqrt(s * s + 15), 4), 0) AS compound
        FROM (
            SELECT title, total,
                   length(title) - length(replace(title, '!', '')) AS cries,
                   length(title) - length(replace(title, '?', '')) AS asks,
                   total + sign(total) * (least(cries, 4) * 0.292
                                          + CASE WHEN asks > 3 THEN 0.96 WHEN asks > 1 THEN asks * 0.18 ELSE 0 END) AS s
            FROM titles
            LEFT JOIN (SELECT title, sum(valence) AS total FROM valences WHERE kind = 'valence' GROUP BY title)
            USING (title)))"""


TOKENS = r"""list_filter(
    list_transform(regexp_split_to_array(title, '[\pZ\t-\r\x85]+'),
                   lambda part: regexp_replace(part, '^[[:punct:]]+|[[:punct:]]+$', '', 'g')),
    lambda word: word <> '')"""

# Mean compound score per group, scaled to integers for exact half-even rounding to four decimal places.
PUBLISHED_SCORE = "coalesce(round_even(avg(round(compound * 10000)), 0) / 10000, 0)"

_FINITE_VALUES = ", ".join(
    f"{finite_or_null(name)} AS {name}" for name in VALUE_COLUMNS.split(", ")
)

BARS = f"""
    bars AS (
        SELECT ticker, trade_date, {_FINITE_VALUES} FROM price_history
        QUALIFY row_id = max(row_id) OVER (PARTITION BY ticker, trade_date))"""

RETURNS = f"""{BARS},
    returns AS (
        SELECT *, CASE WHEN close > 0 AND lag(close) OVER ({BY_DATE}) > 0
                       THEN close * if(stock_splits > 0, stock_splits, 1) / lag(close) OVER ({BY_DATE}) - 1
                  END AS day_return
        FROM bars)"""

FEED_BARS = f"""
    quotes AS (
        SELECT ticker, CAST(timezone(exchange_tz, bar_ts) AS DATE) AS trade_date, {_FINITE_VALUES}, seq, fetched_at
        FROM quote_feed WHERE bar_ts IS NOT NULL),
    feed_bars AS (
        SELECT * EXCLUDE (fetched_at) FROM quotes QUALIFY seq = max(seq) OVER (PARTITION BY ticker, trade_date))"""

MENTIONS = r"""
    portuguese AS (SELECT DISTINCT * FROM articles WHERE language = 'pt'),
    mentions AS (
        SELECT article_id, ticker, published_at, source_name, title,
               coalesce(contains(low_title, low_name), false) AS in_title,
               coalesce(contains(low_content, low_name), false) AS in_content
        FROM (SELECT *, lower(title) AS low_title, lower(content) AS low_content FROM portuguese)
        JOIN (SELECT *, lower(name) AS low_name FROM companies WHERE regexp_matches(name, '[^\pZ\t-\r\x85]'))
          ON contains(low_title, low_name) OR contains(low_content, low_name)),
    newest AS (
        SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY published_at DESC NULLS LAST, article_id) AS place
        FROM mentions QUALIFY place <= 20)"""

RESPONSES = """
    responses AS (
        SELECT *, coalesce(http_status < 400 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END,
                           false) AS usable,
               row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC, response_id DESC) = 1 AS is_newest
        FROM news_responses),
    returned AS (
        SELECT response_id, CAST(pos AS INT) AS pos, ticker, fetched_at, is_newest,
               item ->> '$.source.name' AS source_name, item ->> 'title' AS title, item ->> 'url' AS url,
               try_cast(item ->> 'publishedAt' AS TIMESTAMPTZ) AS published_at
        FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS pos
              FROM (SELECT * EXCLUDE (body), CASE WHEN usable THEN json_extract(body, '$.articles[*]') END AS items
                    FROM responses)))"""
