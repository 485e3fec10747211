"""DuckDB SQL versions of the summary and dashboard queries."""

from quotemill.plans.inputs_sql import (
    BARS,
    BY_DATE,
    round_to_cents,
    finite_or_null,
    indicators_cte,
    label,
    parse_date,
)
from quotemill.plans.responses_sql import NEWS_SENTIMENT


def _json_number(path: str) -> str:
    return finite_or_null(f"try_cast(entry ->> '$.{path}' AS DOUBLE)")


_FIELDS = "name, analyzed_at, quote_date, open, high, low, close, volume, sentiment, next_day, next_week"
_LATEST_FIRST = "ORDER BY analyzed_at DESC NULLS LAST, file_id DESC"

_RECORDS = f"""
    documents AS (
        SELECT file_id, CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body, NULL) END AS document
        FROM summary_files),
    records AS (
        SELECT file_id, ticker, CAST(pos AS INT) AS pos,
               if(json_type(entry, '$.nome_empresa') = 'VARCHAR', entry ->> 'nome_empresa', NULL) AS name,
               try_strptime(entry ->> 'data_analise', '%Y-%m-%d %H:%M:%S') AS analyzed_at,
               {parse_date("entry ->> '$.ultima_cotacao.data'")} AS quote_date,
               {_json_number("ultima_cotacao.abertura")} AS open, {_json_number("ultima_cotacao.alta")} AS high,
               {_json_number("ultima_cotacao.baixa")} AS low, {_json_number("ultima_cotacao.fechamento")} AS close,
               try_cast(trunc({_json_number("ultima_cotacao.volume")}) AS BIGINT) AS volume,
               {_json_number("sentimento_noticias")} AS sentiment, {_json_number("previsoes_ia.proximo_dia")} AS next_day,
               {_json_number("previsoes_ia.proxima_semana")} AS next_week
        FROM (SELECT file_id, unnest(json_keys(document)) AS ticker, unnest(json_extract(document, '$.*')) AS entry,
                     generate_subscripts(json_keys(document), 1) AS pos
              FROM documents)),
    latest AS (
        SELECT *, row_number() OVER (ORDER BY file_id, pos) AS list_place
        FROM (FROM records QUALIFY row_number() OVER (PARTITION BY ticker {_LATEST_FIRST}) = 1)),
    opened AS (FROM latest WHERE name IS NOT NULL QUALIFY list_place = min(list_place) OVER (PARTITION BY name))"""

_CHART = f"""{BARS},
    shown AS (FROM bars QUALIFY row_number() OVER ({BY_DATE} DESC) <= 365),
    {indicators_cte("shown")},
    chart_ends AS (
        SELECT *, min(trade_date) OVER w AS chart_from, min(close) OVER w AS min_close, max(close) OVER w AS max_close
        FROM indicators WINDOW w AS (PARTITION BY ticker) QUALIFY bar = max(bar) OVER w)"""

_DELTAS = f"{round_to_cents('next_day - close')} AS delta_day, {round_to_cents('next_week - close')} AS delta_week"

_TEXT_COLUMNS = f"""
    name || ' (' || ticker || ')' AS heading, strftime(analyzed_at, '%d/%m/%Y %H:%M:%S') AS analyzed_text,
    printf('R$ %.2f', {round_to_cents("close")}) AS close_text,
    replace(printf('%.4f', sentiment), '-0.0000', '0.0000') AS score_text,
    printf('R$ %.2f', {round_to_cents("next_day")}) AS next_day_text,
    printf('R$ %.2f', {round_to_cents("next_week")}) AS next_week_text"""

SUMMARY_JSON_SCAN = f"""
    WITH {_RECORDS} SELECT *, row_number() OVER (PARTITION BY ticker {_LATEST_FIRST}) = 1 AS is_current FROM records"""

LISTED_RECORDS = f"WITH {_RECORDS} SELECT ticker, list_place, {_FIELDS} FROM latest"

CURRENT_RECORDS = f"WITH {_RECORDS} SELECT ticker, {_FIELDS} FROM latest"

DASHBOARD_KPIS = f"""
    WITH {_RECORDS}
    SELECT ticker, heading, analyzed_text, quote_date, close_text, {label("sentiment")} AS label, score_text,
           next_day_text, next_week_text, {_DELTAS}
    FROM (SELECT *, {_TEXT_COLUMNS} FROM latest)"""

ARCHIVED_LABELS = f"WITH {_RECORDS} SELECT file_id, ticker, sentiment, {label('sentiment')} AS label FROM records"

ARCHIVED_DELTAS = f"WITH {_RECORDS} SELECT file_id, ticker, {_DELTAS} FROM records"

ARCHIVED_TEXTS = f"WITH {_RECORDS} SELECT file_id, ticker, {_TEXT_COLUMNS} FROM records"

DASHBOARD_CHART = f"""
    WITH {_CHART}
    SELECT ticker, trade_date, close, sma_20, sma_21, sma_50, std_20, band_upper, band_lower FROM indicators"""

COMPANY_LIST = f"""
    WITH {_RECORDS}
    SELECT latest.list_place, latest.ticker, name, opened.ticker AS opens_ticker
    FROM latest LEFT JOIN opened USING (name)"""

COMPANY_LOOKUP = f"""
    WITH {_RECORDS}
    SELECT request_id, ticker, {_FIELDS}
    FROM (SELECT request_id, company_name AS name FROM dashboard_requests) LEFT JOIN opened USING (name)"""

DASHBOARD_COMPANY_VIEW = f"""
    WITH {_RECORDS}, {_CHART}
    SELECT request_id, CASE WHEN ticker IS NULL THEN 'not_found' WHEN bar IS NULL THEN 'no_history'
                            ELSE 'ok' END AS status,
           ticker, figures.close, label, delta_day, delta_week, bar AS chart_bars, chart_from,
           trade_date AS chart_to, sma_50, band_upper, band_lower
    FROM dashboard_requests
    LEFT JOIN (SELECT *, {label("sentiment")} AS label, {_DELTAS} FROM opened) figures ON name = company_name
    LEFT JOIN chart_ends USING (ticker)"""

STOCK_SCREEN = f"""
    WITH {_CHART}
    SELECT ticker, name, trade_date, close, rsi, sma_50, band_upper, band_lower, min_close, max_close, label,
           if(rsi IS NULL, NULL, rank() OVER (ORDER BY round(rsi, 6) DESC NULLS LAST)) AS rsi_rank
    FROM companies JOIN chart_ends USING (ticker) JOIN ({NEWS_SENTIMENT}) USING (ticker)"""

FORECAST_TRACK_RECORD = f"""
    WITH {_RECORDS}, {BARS},
    published AS (
        FROM records WHERE quote_date IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY ticker, quote_date {_LATEST_FIRST}) = 1),
    forecasts AS (
        SELECT ticker, 'day' AS horizon, close AS base, next_day AS forecast, quote_date + 1 AS due FROM published
        UNION ALL SELECT ticker, 'week', close, next_week, quote_date + 7 FROM published)
    SELECT forecasts.ticker, horizon, count(*) AS cases, avg(abs(forecast - close)) AS mae,
           avg(forecast - close) AS bias, avg(abs(base - close)) AS naive_mae,
           avg(CAST(sign(forecast - base) = sign(close - base) AS INT)) AS hit_rate
    FROM forecasts ASOF JOIN bars ON bars.ticker = forecasts.ticker AND due <= trade_date
    WHERE forecast + base + close IS NOT NULL GROUP BY ALL"""

SENTIMENT_LABEL_CHANGES = f"""
    WITH {_RECORDS},
    runs AS (
        SELECT ticker, analyzed_at, {label("sentiment")} AS label, sentiment FROM records
        WHERE analyzed_at IS NOT NULL AND sentiment IS NOT NULL
        QUALIFY file_id = max(file_id) OVER (PARTITION BY ticker, analyzed_at))
    SELECT *, lag(analyzed_at) OVER w AS previous_at, lag(label) OVER w AS previous_label,
           lag(sentiment) OVER w AS previous_sentiment
    FROM runs WINDOW w AS (PARTITION BY ticker ORDER BY analyzed_at) QUALIFY label <> previous_label"""
