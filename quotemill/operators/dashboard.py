"""Dashboard metrics, chart data and company lists, computed for all tickers at once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions import display
from quotemill.functions.numbers import round_scaled
from quotemill.functions.rolling import unbounded_window
from quotemill.operators.bars import get_latest_bars
from quotemill.operators.indicators import (
    compute_latest_indicators,
    with_bollinger_bands,
    with_moving_averages,
)
from quotemill.operators.joins import broadcast_if_small, salted_join
from quotemill.operators.ordering import with_global_row_number, first_per_key
from quotemill.schemas import BAR_KEY
from quotemill.session import checkpoint, spread

CHART_BARS = 365
CHART_INDICATORS = ("sma_50", "band_upper", "band_lower")


def build_chart_data(bars: DataFrame, num_bars: int = CHART_BARS) -> DataFrame:
    """Return each ticker's latest bars with moving averages and Bollinger bands.

    The history is truncated first, so each indicator's warm-up period falls inside the chart.
    """
    indicators = with_bollinger_bands(
        with_moving_averages(get_latest_bars(bars, num_bars), (21, 50))
    )
    return indicators.select(
        *BAR_KEY,
        "close",
        "sma_20",
        "sma_21",
        "sma_50",
        "std_20",
        "band_upper",
        "band_lower",
    )


def summarise_charts(bars: DataFrame, num_bars: int = CHART_BARS) -> DataFrame:
    """Return each ticker's latest bar and indicators, with its chart's bar count, start date and price range."""
    chart_stats = {
        "chart_bars": F.count("*"),
        "chart_from": F.min("trade_date"),
        "min_close": F.min("close"),
        "max_close": F.max("close"),
    }
    chart_bars = get_latest_bars(bars.select(*BAR_KEY, "close"), num_bars)
    return compute_latest_indicators(
        chart_bars.withColumns(
            {name: agg.over(unbounded_window()) for name, agg in chart_stats.items()}
        )
    )


def with_deltas(records: DataFrame) -> DataFrame:
    """Add `delta_day` and `delta_week`, the forecasts minus the latest close, rounded to cents."""
    deltas = {
        f"delta_{horizon}": round_scaled(F.col(f"next_{horizon}") - F.col("close"))
        for horizon in ("day", "week")
    }
    return records.withColumns(deltas)


def with_display_columns(records: DataFrame) -> DataFrame:
    """Add `heading`, `label`, deltas and formatted text columns to summary records."""
    return with_deltas(records).withColumns(
        {
            "heading": display.format_heading(F.col("name"), F.col("ticker")),
            "label": display.sentiment_label(F.col("sentiment")),
            "analyzed_text": display.format_day_first(F.col("analyzed_at")),
            "score_text": display.format_decimal(F.col("sentiment"), 4),
            **{
                f"{name}_text": display.price_text(F.col(name))
                for name in ("close", "next_day", "next_week")
            },
        }
    )


def first_per_name(records: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Deduplicate records by exact name, keeping the first by `order_by` and dropping null names."""
    return first_per_key(
        records.filter(F.col("name").isNotNull()),
        ["name"],
        [F.asc(name) for name in order_by],
    )


def list_selectable_companies(records: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Number companies by `order_by` and add `opens_ticker`, the first ticker with the same name."""
    entries = with_global_row_number(
        records.select("ticker", "name", *order_by), order_by, "list_place"
    )
    ticker_lookup = first_per_name(entries, order_by).select(
        "name", F.col("ticker").alias("opens_ticker")
    )
    joined = salted_join(entries, ticker_lookup, ["name"], "ticker", "left")
    return joined.select("list_place", "ticker", "name", "opens_ticker")


def look_up_requests(requests: DataFrame, name_lookup: DataFrame) -> DataFrame:
    """Left join requests to `name_lookup` on company name. Requests are skewed towards a few names."""
    request_names = requests.select("request_id", F.col("company_name").alias("name"))
    return salted_join(request_names, name_lookup, ["name"], "request_id", "left")


def build_responses(
    requests: DataFrame, records: DataFrame, order_by: Sequence[str], bars: DataFrame
) -> DataFrame:
    """Return company metrics and a chart summary per request; `status` is ok, no_history or not_found.

    Only requested tickers are charted. If they can be broadcast, other bars are filtered out before any shuffle.
    """
    requested_names = requests.select(F.col("company_name").alias("name")).distinct()
    metrics = with_display_columns(
        first_per_name(records, order_by).join(requested_names, "name")
    )
    companies = checkpoint(
        metrics.select("ticker", "name", "close", "label", "delta_day", "delta_week")
    )
    requested_bars = bars.join(
        broadcast_if_small(companies.select("ticker")), "ticker", "left_semi"
    )
    charts = summarise_charts(spread(requested_bars, "ticker")).withColumnRenamed(
        "trade_date", "chart_to"
    )
    responses = companies.join(
        charts.select(
            "ticker", "chart_bars", "chart_from", "chart_to", *CHART_INDICATORS
        ),
        "ticker",
        "left",
    )
    status = (
        F.when(F.isnull("ticker"), "not_found")
        .when(F.isnull("chart_bars"), "no_history")
        .otherwise("ok")
    )
    return look_up_requests(requests, responses).select(
        "request_id", status.alias("status"), *responses.drop("name").columns
    )


def build_screener(
    companies: DataFrame, bars: DataFrame, sentiment: DataFrame
) -> DataFrame:
    """Return the latest indicators, price range, sentiment label and `rsi_rank` per listed company with bars."""
    latest = companies.join(summarise_charts(bars), "ticker").join(
        sentiment.select("ticker", "label"), "ticker"
    )
    columns = [
        "ticker",
        "name",
        "trade_date",
        "close",
        "rsi",
        *CHART_INDICATORS,
        "min_close",
        "max_close",
        "label",
    ]
    screener = checkpoint(latest.select(*columns, F.round("rsi", 6).alias("level")))
    rsi_counts = screener.filter(F.col("level").isNotNull()).groupBy("level").count()
    ranks = with_global_row_number(
        rsi_counts, [F.desc("level")], "rsi_rank", weight="count"
    )
    return salted_join(screener, ranks, ["level"], "ticker", "left").select(
        *columns, "rsi_rank"
    )
