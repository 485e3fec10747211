"""Window expressions over price bars, partitioned by ticker.

The input must have one row per ticker and day. This bounds each window partition to a few hundred
rows per year, regardless of how many rows the ticker had before deduplication.
"""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def ticker_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by ascending trade date."""
    return Window.partitionBy("ticker").orderBy("trade_date")


def trailing_window(window_size: int) -> WindowSpec:
    """Return a window over the last `window_size` bars, including the current one. Calendar gaps are ignored."""
    return ticker_window().rowsBetween(1 - window_size, Window.currentRow)


def expanding_window() -> WindowSpec:
    """Return a window over the current bar and all preceding bars."""
    return ticker_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def unbounded_window() -> WindowSpec:
    """Return a window over all of a ticker's bars, reusing the sort of the other windows."""
    return ticker_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def count_following_bars() -> Column:
    """Count the ticker's bars after the current one (0 for the latest bar)."""
    return F.count("*").over(unbounded_window()) - F.row_number().over(ticker_window())


def previous_value(value: Column | str) -> Column:
    """Return the value from the ticker's previous bar."""
    return F.lag(value).over(ticker_window())


def rolling_mean(value: Column | str, window_size: int) -> Column:
    """Return the mean of the last `window_size` values, or null if any are missing."""
    return F.when(
        _is_window_full(value, window_size),
        F.sum(value).over(trailing_window(window_size)) / window_size,
    )


def rolling_std(value: Column | str, window_size: int) -> Column:
    """Return the sample standard deviation of the last `window_size` values, or null if any are missing."""
    return F.when(
        _is_window_full(value, window_size),
        F.stddev_samp(value).over(trailing_window(window_size)),
    )


def _is_window_full(value: Column | str, window_size: int) -> Column:
    return F.count(value).over(trailing_window(window_size)) == window_size
