"""K-means clustering of tickers by return, volatility and liquidity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.numbers import finite
from quotemill.operators.bars import with_returns
from quotemill.session import checkpoint

CLUSTER_FEATURES = ("mean_return", "std_return", "log_volume")

_TICKERS_PER_TASK = 50_000


def compute_ticker_features(bars: DataFrame, min_bars: int = 50) -> DataFrame:
    """Compute `CLUSTER_FEATURES` for tickers with at least `min_bars` bars that have a return and non-negative volume."""
    return (
        with_returns(bars)
        .filter(F.col("day_return").isNotNull() & (F.col("volume") >= 0))
        .groupBy("ticker")
        .agg(
            F.avg("day_return").alias("mean_return"),
            F.stddev_samp("day_return").alias("std_return"),
            F.avg(F.log1p("volume")).alias("log_volume"),
            F.count("*").alias("bars"),
        )
        .filter(F.col("bars") >= min_bars)
        .drop("bars")
    )


def cluster_tickers(
    features: DataFrame, num_clusters: int = 8, seed: int = 42
) -> DataFrame:
    """Assign each ticker a `cluster` by running k-means on the standardised features.

    Constant or non-finite features get a z-score of 0.

    The initial centroids are sampled by row position, so the rows are first partitioned and sorted by
    ticker alone to make the clusters deterministic.
    """
    features = checkpoint(features)
    moments = [
        F.struct(F.avg(finite(F.col(name))), F.stddev_pop(finite(F.col(name))))
        for name in CLUSTER_FEATURES
    ]
    ticker_count, *feature_stats = features.agg(F.count("*"), *moments).first()
    if not ticker_count:
        return features.withColumn("cluster", F.lit(0))
    z_scores = [
        F.coalesce(finite(F.try_divide(F.col(name) - mean, F.lit(stddev))), F.lit(0.0))
        for name, (mean, stddev) in zip(CLUSTER_FEATURES, feature_stats)
    ]
    vectors = checkpoint(
        features.repartition(ticker_count // _TICKERS_PER_TASK + 2, "ticker")
        .sortWithinPartitions("ticker")
        .withColumn("features", array_to_vector(F.array(*z_scores)))
    )
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=100, tol=0.01, predictionCol="cluster"
    ).fit(vectors)
    return model.transform(vectors).drop("features")
