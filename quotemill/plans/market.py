"""Queries for returns and risk across all tickers."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.models.clusters import cluster_tickers, compute_ticker_features
from quotemill.operators import market
from quotemill.operators.peers import find_correlated_peers
from quotemill.plans.inputs import load_bars, load_companies, load_returns


def risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total return, volatility and maximum drawdown per ticker and calendar year."""
    return market.compute_yearly_risk(load_returns(spark, data_dir))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sector breadth: advancers, decliners, tickers above their SMA and an equal-weighted index."""
    return market.compute_market_breadth(load_bars(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten gainers and top ten losers among listed companies for each trading day."""
    return market.rank_movers(
        load_returns(spark, data_dir), load_companies(spark, data_dir)
    )


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's beta against the sector over a rolling window of 50 returns."""
    return market.compute_rolling_beta(load_returns(spark, data_dir))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the tail quantiles and median of daily returns, per month and overall, for risk limits."""
    return market.estimate_return_quantiles(load_returns(spark, data_dir))


def approx_correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticker pairs per quarter with a return similarity of at least 0.85; a few pairs may be missed."""
    return find_correlated_peers(load_returns(spark, data_dir))


def ticker_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickers into at most eight clusters by return, volatility and liquidity."""
    return cluster_tickers(compute_ticker_features(load_bars(spark, data_dir)))
