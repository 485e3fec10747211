"""DuckDB SQL reference queries for price history."""

from quotemill.plans.inputs_sql import (
    BARS,
    BY_DATE,
    FEED_BARS,
    VALUE_COLUMNS,
    round_to_cents,
    finite_or_null,
    parse_date,
)

_VALUE_COLUMN_NAMES = VALUE_COLUMNS.split(", ")
_TODAY = "DATE '2024-03-01'"


def _csv_field(column: str) -> str:
    return f"fields[list_position(header, '{column}')]"


def _csv_number(column: str) -> str:
    return finite_or_null(f"try_cast({_csv_field(column)} AS DOUBLE)")


def _changed_columns(left: str, right: str) -> str:
    diff_exprs = ", ".join(
        f"if({left}.{name} IS DISTINCT FROM {right}.{name}, '{name}', NULL)"
        for name in _VALUE_COLUMN_NAMES
    )
    return f"concat_ws(',', {diff_exprs})"


def _scheduled_run_cte(run_number: int, run_date: str) -> str:
    return f"""
    run_{run_number} AS (
        SELECT * FROM run_{run_number - 1}
        UNION ALL
        SELECT ticker, trade_date, {VALUE_COLUMNS}, seq, DATE '{run_date}'
        FROM quotes SEMI JOIN companies USING (ticker)
        LEFT JOIN (SELECT ticker, max(trade_date) AS last_date FROM run_{run_number - 1} GROUP BY ticker) USING (ticker)
        WHERE fetched_at <= TIMESTAMPTZ '{run_date} 18:00:00+00'
          AND (last_date IS NULL OR (last_date < DATE '{run_date}' AND trade_date > last_date))
        QUALIFY seq = max(seq) OVER (PARTITION BY ticker, trade_date))"""


_FILES = rf"""
    files AS (
        SELECT file_name, file_name[:-15] AS ticker, regexp_split_to_array(content, '\r?\n') AS lines,
               string_split(lines[1], ',') AS header
        FROM history_files),
    lines AS (
        SELECT ticker, line_number, {parse_date(_csv_field("Date"))} AS trade_date,
               {_csv_number("Open")} AS open, {_csv_number("High")} AS high, {_csv_number("Low")} AS low,
               {_csv_number("Close")} AS close, try_cast(trunc({_csv_number("Volume")}) AS BIGINT) AS volume,
               {_csv_number("Dividends")} AS dividends, {_csv_number("Stock Splits")} AS stock_splits
        FROM (SELECT *, string_split(line, ',') AS fields
              FROM (SELECT ticker, header, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_number
                    FROM files))
        WHERE line_number > 1 AND regexp_matches(line, '\S')),
    broken AS (
        SELECT ticker FROM files WHERE NOT list_contains(header, 'Date')
        UNION SELECT ticker FROM lines WHERE trade_date IS NULL),
    file_bars AS (
        SELECT ticker, trade_date, {VALUE_COLUMNS} FROM lines ANTI JOIN broken USING (ticker)
        QUALIFY line_number = max(line_number) OVER (PARTITION BY ticker, trade_date))"""

_REFRESHED = f"""{_FILES}, {FEED_BARS},
    plan AS (
        SELECT ticker, ord,
               CASE WHEN ticker IN (FROM broken) THEN 'failed' WHEN last_date IS NULL THEN 'full'
                    WHEN last_date < {_TODAY} THEN 'incremental' ELSE 'current' END AS mode,
               last_date, if(last_date < {_TODAY}, last_date + 1, NULL) AS start_date
        FROM companies
        LEFT JOIN (SELECT ticker, max(trade_date) AS last_date FROM file_bars GROUP BY ticker) USING (ticker)),
    pending AS (
        SELECT feed_bars.*, mode FROM feed_bars JOIN plan USING (ticker)
        WHERE mode = 'full' OR trade_date >= start_date),
    refreshed AS (
        SELECT *, 'stored' AS origin FROM file_bars SEMI JOIN companies USING (ticker)
        UNION ALL SELECT ticker, trade_date, {VALUE_COLUMNS}, 'feed' FROM pending)"""

_ROUNDED_PRICES = ", ".join(
    f"{round_to_cents(name)} AS {name}" for name in ("open", "high", "low", "close")
)
_RUN_DAYS = ("2024-02-26", "2024-02-27", "2024-02-28", "2024-02-29", "2024-03-01")

COMPANIES = "SELECT ticker, name, ord FROM companies"

STORED_BARS = f"WITH {BARS} FROM bars"

FILE_BARS = f"WITH {_FILES} FROM file_bars"

HISTORY_REFRESH = f"WITH {_REFRESHED} FROM refreshed"

HISTORY_BACKFILL = f"WITH {FEED_BARS} SELECT * EXCLUDE (seq) FROM feed_bars SEMI JOIN companies USING (ticker)"

HISTORY_STATUS = f"""
    WITH {_REFRESHED}
    SELECT ticker, CASE WHEN mode = 'failed' THEN mode WHEN count(origin) = 0 THEN 'no_data' ELSE 'ok' END AS status,
           count(origin) AS bars, min(trade_date) AS first_date, max(trade_date) AS last_date,
           last(close ORDER BY trade_date) AS last_close, CAST(sum(volume) AS BIGINT) AS total_volume
    FROM plan LEFT JOIN refreshed USING (ticker) GROUP BY ticker, mode"""

HISTORY_DAILY_RUNS = f"""
    WITH {FEED_BARS},
    run_0 AS (SELECT *, trade_date AS loaded_on FROM feed_bars WHERE false),
    {",".join(_scheduled_run_cte(run_number, run_date) for run_number, run_date in enumerate(_RUN_DAYS, start=1))}
    FROM run_{len(_RUN_DAYS)}"""

REFRESH_PLAN = f"""
    WITH {_REFRESHED}
    SELECT *, (SELECT count(*) FROM pending WHERE pending.ticker = plan.ticker) AS pending_bars FROM plan"""

QUOTES_BACKFILL = (
    f"WITH {_REFRESHED} SELECT * EXCLUDE (mode) FROM pending WHERE mode = 'full'"
)

QUOTES_INCREMENTAL = (
    f"WITH {_REFRESHED} SELECT * EXCLUDE (mode) FROM pending WHERE mode = 'incremental'"
)

HISTORY_UPSERT = f"""
    WITH {BARS}, {FEED_BARS}
    SELECT f.* EXCLUDE (seq),
           CASE WHEN b.ticker IS NULL THEN 'inserted' WHEN {_changed_columns("b", "f")} = '' THEN 'unchanged'
                ELSE 'updated' END AS action
    FROM feed_bars f LEFT JOIN bars b USING (ticker, trade_date)
    UNION ALL SELECT *, 'kept' FROM bars ANTI JOIN feed_bars USING (ticker, trade_date)"""

HISTORY_STORE_LOOKUP = f"""
    WITH {BARS}
    FROM bars
    WHERE ticker IN (SELECT ticker FROM companies WHERE name IN (SELECT company_name FROM dashboard_requests))"""

HISTORY_FILE_AUDIT = f"""
    WITH {_FILES}
    SELECT file_name, ticker, ticker IN (SELECT ticker FROM companies) AS listed,
           CASE WHEN ticker IN (FROM broken) THEN 'broken' WHEN count(line_number) = 0 THEN 'empty'
                ELSE 'ok' END AS status,
           count(line_number) AS data_lines, count(line_number) FILTER (trade_date IS NULL) AS bad_dates,
           count(line_number) FILTER (open + high + low + close + volume IS NULL) AS bad_numbers,
           count(trade_date) - count(DISTINCT trade_date) AS repeated_dates,
           min(trade_date) AS first_date, max(trade_date) AS last_date,
           list(trade_date ORDER BY line_number) FILTER (trade_date IS NOT NULL) IS NOT DISTINCT FROM
           list(trade_date ORDER BY trade_date) FILTER (trade_date IS NOT NULL) AS in_order
    FROM (SELECT file_name, ticker FROM files) LEFT JOIN lines USING (ticker) GROUP BY file_name, ticker"""

HISTORY_COPY_CHECK = f"""
    WITH {_FILES}, {BARS}
    SELECT ticker, trade_date,
           CASE WHEN b.ticker IS NULL THEN 'file_only' WHEN f.ticker IS NULL THEN 'store_only'
                WHEN {_changed_columns("f", "b")} <> '' THEN 'changed' END AS difference,
           f.close AS file_close, b.close AS store_close, f.volume AS file_volume, b.volume AS store_volume
    FROM file_bars f FULL JOIN bars b USING (ticker, trade_date)
    WHERE difference IS NOT NULL AND ticker NOT IN (FROM broken)"""

LAST_STORED_DATE = (
    "SELECT ticker, max(trade_date) AS last_date FROM price_history GROUP BY ticker"
)

MISSED_CORRECTIONS = f"""
    WITH {BARS}, {FEED_BARS}
    SELECT ticker, trade_date, if(b.ticker IS NULL, 'missing', 'changed') AS kind,
           if(b.ticker IS NULL, NULL, {_changed_columns("b", "f")}) AS changed_columns,
           seq, b.close AS stored_close, f.close AS feed_close
    FROM feed_bars f JOIN ({LAST_STORED_DATE}) USING (ticker) LEFT JOIN bars b USING (ticker, trade_date)
    WHERE trade_date <= last_date AND changed_columns IS DISTINCT FROM ''"""

HISTORY_GAPS = rf"""
    WITH days AS (
        SELECT DISTINCT ticker, trade_date, regexp_extract(ticker, '\.([^.]*)$', 1) AS exchange FROM price_history),
    steps AS (
        SELECT ticker, lag(trade_date) OVER ({BY_DATE}) AS last_before, trade_date AS first_after, exchange FROM days)
    SELECT steps.*, count(*) AS missing_sessions
    FROM steps JOIN (SELECT DISTINCT exchange, trade_date FROM days) USING (exchange)
    WHERE trade_date > last_before AND trade_date < first_after GROUP BY ALL"""

FEED_TRADE_DATES = """
    SELECT seq, exchange_tz, ticker, CAST(timezone(exchange_tz, bar_ts) AS DATE) AS trade_date FROM quote_feed"""

FEED_VALIDATION = """
    SELECT seq, ticker, CAST(timezone(exchange_tz, bar_ts) AS DATE) AS trade_date,
           CASE WHEN bar_ts IS NULL THEN 'no_time'
                WHEN (isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
                      AND volume IS NOT NULL) IS NOT TRUE THEN 'missing_value'
                WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'bad_price'
                WHEN volume < 0 THEN 'bad_volume'
                WHEN high < open OR high < low OR high < close OR low > open OR low > close THEN 'bad_range'
           END AS reason
    FROM quote_feed WHERE reason IS NOT NULL"""

BAR_VERSIONS = f"""
    WITH {FEED_BARS},
    marked AS (
        SELECT *, ({VALUE_COLUMNS}) IS DISTINCT FROM lag(({VALUE_COLUMNS})) OVER (PARTITION BY ticker, trade_date ORDER BY seq)
                  AS differs
        FROM quotes)
    SELECT ticker, trade_date, version, min(seq) AS from_seq,
           lead(min(seq)) OVER (PARTITION BY ticker, trade_date ORDER BY version) AS to_seq,
           count(*) AS deliveries, {VALUE_COLUMNS}
    FROM (SELECT *, count(*) FILTER (differs) OVER (PARTITION BY ticker, trade_date ORDER BY seq) AS version
          FROM marked)
    GROUP BY ticker, trade_date, version, {VALUE_COLUMNS}"""

LATEST_QUOTE = f"""
    WITH {BARS}
    SELECT ticker, trade_date AS quote_date, {_ROUNDED_PRICES}, volume FROM bars
    QUALIFY trade_date = max(trade_date) OVER (PARTITION BY ticker)"""

LAST_N_BARS = f"WITH {BARS} FROM bars QUALIFY row_number() OVER ({BY_DATE} DESC) <= 365"

QUOTE_ROUNDING = (
    f"WITH {BARS} SELECT ticker, trade_date, {_ROUNDED_PRICES}, volume FROM bars"
)

ADJUSTED_HISTORY = f"""
    WITH {BARS},
    steps AS (
        SELECT *, if(stock_splits > 0, stock_splits, 1) AS split, lag(close) OVER ({BY_DATE}) AS earlier,
               if(earlier > 0, 1 - dividends * split / earlier, NULL) AS ratio
        FROM bars),
    factors AS (
        SELECT *, coalesce(product(if(ratio > 0 AND ratio < 1, ratio, 1) / split) OVER later, 1) AS price_factor,
               coalesce(product(split) OVER later, 1) AS shares
        FROM steps WINDOW later AS ({BY_DATE} ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING))
    SELECT ticker, trade_date, price_factor, open * price_factor AS adj_open, high * price_factor AS adj_high,
           low * price_factor AS adj_low, close * price_factor AS adj_close, volume * shares AS adj_volume
    FROM factors"""

PERIOD_BARS = f"""
    WITH {BARS}
    SELECT ticker, period, CAST(date_trunc(period, trade_date) AS DATE) AS period_start, count(*) AS bars,
           first(open ORDER BY trade_date) FILTER (open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
           last(close ORDER BY trade_date) FILTER (close IS NOT NULL) AS close, CAST(sum(volume) AS BIGINT) AS volume
    FROM (SELECT *, unnest(['week', 'month']) AS period FROM bars) GROUP BY ticker, period, period_start"""
