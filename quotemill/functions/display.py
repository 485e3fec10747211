"""Display formatting for dashboard values. Formatting a null input returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotemill.functions.dates import format_timestamp_ntz
from quotemill.functions.numbers import round_scaled

# Maximum absolute score that is labelled neutral.
NEUTRAL_THRESHOLD = 0.15


def sentiment_label(score: Column) -> Column:
    """Label a score as Positivo, Negativo or Neutro. Null scores and scores exactly at a threshold are neutral."""
    label = F.when(score > NEUTRAL_THRESHOLD, "Positivo").when(
        score < -NEUTRAL_THRESHOLD, "Negativo"
    )
    return label.otherwise("Neutro")


def format_decimal(value: Column, places: int) -> Column:
    """Format a number to fixed decimal places, with a decimal point and no thousands separator."""
    return F.when(
        value.isNotNull(), F.format_string(f"%.{places}f", round_scaled(value, places))
    )


def price_text(value: Column) -> Column:
    """Format a price, e.g. `R$ 30.50`."""
    return F.concat(F.lit("R$ "), format_decimal(value, 2))


def format_day_first(timestamp: Column) -> Column:
    """Format a timestamp without time zone as dd/MM/yyyy HH:mm:ss."""
    return F.regexp_replace(
        format_timestamp_ntz(timestamp), r"^(\d+)-(\d+)-(\d+)", "$3/$2/$1"
    )


def format_heading(name: Column, ticker: Column) -> Column:
    """Format a company page title as `name (ticker)`."""
    return F.concat(name, F.lit(" ("), ticker, F.lit(")"))
