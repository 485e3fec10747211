"""Returns and risk, per ticker and across all tickers."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.numbers import TOLERANCE
from quotemill.functions.rolling import ticker_window, trailing_window
from quotemill.operators.bars import with_returns
from quotemill.operators.indicators import with_moving_averages
from quotemill.operators.ordering import top_n_per_key
from quotemill.schemas import BAR_KEY

SESSIONS_PER_YEAR = 252
QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def compute_yearly_risk(returns: DataFrame) -> DataFrame:
    """Total return, annualised volatility and worst drawdown per ticker and calendar year."""
    year_so_far = (
        Window.partitionBy("ticker", "year")
        .orderBy("trade_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        returns.withColumn("year", F.year("trade_date"))
        .withColumn("value", F.product(1 + F.col("day_return")).over(year_so_far))
        .withColumn("peak", F.greatest(F.max("value").over(year_so_far), F.lit(1.0)))
        .groupBy("ticker", "year")
        .agg(
            F.count("*").alias("observations"),
            (F.max_by("value", "trade_date") - 1).alias("total_return"),
            (F.stddev_samp("day_return") * math.sqrt(SESSIONS_PER_YEAR)).alias(
                "volatility"
            ),
            F.max(1 - F.col("value") / F.col("peak")).alias("max_drawdown"),
        )
    )


def compute_market_breadth(bars: DataFrame) -> DataFrame:
    """Per day the advancers, decliners and tickers above their 50-bar average, and an equal-weight index."""
    days = (
        with_moving_averages(with_returns(bars), (50,))
        .groupBy("trade_date")
        .agg(
            F.count("*").alias("tickers"),
            F.count_if(F.col("day_return") > TOLERANCE).alias("advancers"),
            F.count_if(F.col("day_return") < -TOLERANCE).alias("decliners"),
            F.count_if(F.col("close") - F.col("sma_50") > TOLERANCE).alias(
                "above_sma_50"
            ),
            F.avg("day_return").alias("mean_return"),
        )
    )
    # One row per day is left, however many tickers there are, so the calendar bounds this window.
    days_so_far = Window.orderBy("trade_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    growth = F.product(1 + F.coalesce("mean_return", F.lit(0.0))).over(days_so_far)
    return days.withColumn("index_level", 100 * growth)


def rank_movers(returns: DataFrame, companies: DataFrame, count: int = 10) -> DataFrame:
    """Per day the listed companies with the greatest gains and losses, compared at 9 decimals."""
    move = F.col("move")
    moves = (
        returns.join(companies.select("ticker", "name"), "ticker")
        .withColumn("move", F.rint(F.col("day_return") * 1e9))
        .filter(move != 0)
        .withColumn("side", F.when(move > 0, "gain").otherwise("loss"))
    )
    ranked = top_n_per_key(
        moves, ["trade_date", "side"], [F.abs(move).desc(), F.asc("ticker")], count
    )
    return ranked.select("trade_date", "side", "place", "ticker", "name", "day_return")


def compute_rolling_beta(returns: DataFrame, period: int = 50) -> DataFrame:
    """Regress each ticker's last `period` returns on the mean return of all tickers on the same days."""
    # One row per day: the calendar bounds the broadcast, and the returns stay partitioned by ticker.
    market = F.broadcast(
        returns.groupBy("trade_date").agg(F.avg("day_return").alias("market"))
    )
    moments = {"covariance": F.covar_pop("market", "day_return")} | {
        f"{series}_{aggregate.__name__}": aggregate(series)
        for series in ("market", "day_return")
        for aggregate in (F.sum, F.var_pop, F.min, F.max)
    }

    def moves(series: str) -> Column:
        return F.col(f"{series}_max") - F.col(f"{series}_min") > TOLERANCE

    beta = F.when(moves("market"), F.try_divide("covariance", "market_var_pop"))
    pearson = F.try_divide(
        "covariance", F.sqrt(F.col("market_var_pop") * F.col("day_return_var_pop"))
    )
    return (
        returns.join(market, "trade_date")
        .withColumns(
            {
                name: moment.over(trailing_window(period))
                for name, moment in moments.items()
            }
        )
        .withColumn("returns_so_far", F.row_number().over(ticker_window()))
        .filter(F.col("returns_so_far") >= period)
        .select(
            *BAR_KEY,
            beta.alias("beta"),
            ((F.col("day_return_sum") - beta * F.col("market_sum")) / period).alias(
                "alpha"
            ),
            F.when(moves("market") & moves("day_return"), pearson).alias("correlation"),
        )
    )


def estimate_return_quantiles(returns: DataFrame, accuracy: int = 5_000) -> DataFrame:
    """Tails and median of all returns per month and overall, from sketches with rank error 1 / `accuracy`."""
    month = F.substring_index(F.col("month").cast("string"), "-", 2)
    return (
        returns.rollup(F.trunc("trade_date", "month").alias("month"))
        .agg(
            F.count("*").alias("observations"),
            F.percentile_approx("day_return", list(QUANTILES.values()), accuracy).alias(
                "quantiles"
            ),
        )
        .select(
            F.coalesce(month, F.lit("all")).alias("period"),
            "observations",
            *(
                F.col("quantiles")[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ),
        )
    )
