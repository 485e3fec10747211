"""Column groups and the declared schemas of the input tables."""

PRICE_COLUMNS = ("open", "high", "low", "close")
VALUE_COLUMNS = (*PRICE_COLUMNS, "volume", "dividends", "stock_splits")
BAR_KEY = ("ticker", "trade_date")
BAR_COLUMNS = (*BAR_KEY, *VALUE_COLUMNS)

# Fields of a company's daily summary record, excluding the ticker.
RECORD_FIELDS = (
    "name",
    "analyzed_at",
    "quote_date",
    *PRICE_COLUMNS,
    "volume",
    "sentiment",
    "next_day",
    "next_week",
)

_VALUE_SCHEMA = "open double, high double, low double, close double, volume bigint, dividends double, stock_splits double"
BAR_SCHEMA = f"ticker string, trade_date date, {_VALUE_SCHEMA}"

TABLE_SCHEMAS = {
    "companies": "ticker string, name string, ord bigint",
    "quote_feed": (
        f"seq bigint, ticker string, bar_ts timestamp, exchange_tz string, {_VALUE_SCHEMA}, fetched_at timestamp"
    ),
    "history_files": "file_name string, content string",
    "price_history": f"row_id bigint, {BAR_SCHEMA}",
    "news_responses": "response_id bigint, ticker string, fetched_at timestamp, http_status int, body string",
    "articles": (
        "article_id bigint, source_name string, language string, published_at timestamp, "
        "title string, content string, landed_at timestamp"
    ),
    "lexicon": "token string, kind string, weight double",
    "summary_files": "file_id bigint, body string",
    "dashboard_requests": "request_id bigint, requested_at timestamp, company_name string",
    "english_headlines": "article_id bigint, language string, published_at timestamp, title string",
    "english_lexicon": "token string, kind string, weight double",
    "emoji_names": "emoji string, description string",
    "exchange_sessions": "session_id bigint, exchange string, session_date date",
}
