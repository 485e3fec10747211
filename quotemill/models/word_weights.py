"""Signed weights for headline words, fitted by ridge regression on subsequent price moves."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.dates import utc_date
from quotemill.functions.numbers import TOLERANCE
from quotemill.operators.joins import salted_join
from quotemill.operators.news_prices import with_next_return
from quotemill.operators.scoring import tokenize
from quotemill.session import checkpoint

MIN_DOC_FREQ = 10
L2_PENALTY = 0.01

# Maximum number of token weights held in one dense vector. Weights of rarer tokens stay in a DataFrame.
MAX_VECTOR_TOKENS = 2**16

_CONVERGENCE_TOLERANCE = 1e-5
_RESIDUAL_TOLERANCE = 1e-10


def build_headline_samples(mentions: DataFrame, bars: DataFrame) -> DataFrame:
    """Build one training sample per ticker mention that has a date and a title.

    `tokens` holds the title's distinct tokens, and `outcome` is the sign of the next return.
    """
    headlines = mentions.filter(F.col("title") != "").withColumn(
        "news_date", utc_date(F.col("published_at"))
    )
    headlines = checkpoint(
        headlines.select("ticker", "news_date", "article_id", "title").dropna()
    )
    next_return = F.col("day_return")
    outcome = (
        F.when(F.abs(next_return) > TOLERANCE, F.signum(next_return))
        .otherwise(0.0)
        .alias("outcome")
    )
    returns = with_next_return(headlines.select("ticker", "news_date").distinct(), bars)
    joined = salted_join(
        headlines,
        returns.select("ticker", "news_date", outcome),
        ["ticker", "news_date"],
        "article_id",
    )
    tokens = F.transform(tokenize(F.col("title")), lambda token: F.lower(token))
    return joined.select(F.array_distinct(tokens).alias("tokens"), "outcome")


def fit_word_weights(
    samples: DataFrame,
    min_doc_freq: int = MIN_DOC_FREQ,
    penalty: float = L2_PENALTY,
    max_vector_tokens: int = MAX_VECTOR_TOKENS,
) -> DataFrame:
    """Fit ridge regression weights for the tokens that occur in at least `min_doc_freq` samples.

    Returns each `token` with its document frequency (`cases`), its `weight` and the model `intercept`.
    The objective is the mean squared error plus `penalty` times the sum of the squared weights.

    The `max_vector_tokens` most frequent tokens are fitted jointly. If any remain, the joint fit alternates
    with residual-based updates to those rare tokens until convergence, which is fast as they have little influence.
    """
    samples = checkpoint(samples.withColumn("case", F.monotonically_increasing_id()))
    occurrences = samples.select("case", F.explode("tokens").alias("token"))
    doc_freqs = checkpoint(
        occurrences.groupBy("token")
        .agg(F.count("*").alias("cases"))
        .filter(F.col("cases") >= min_doc_freq)
    )
    if doc_freqs.isEmpty():
        return doc_freqs.withColumns({"weight": F.lit(0.0), "intercept": F.lit(0.0)})
    params = {
        "inputCol": "tokens",
        "outputCol": "features",
        "minDF": min_doc_freq,
        "vocabSize": max_vector_tokens,
    }
    vectoriser = CountVectorizer(**params).fit(samples)
    vocabulary = vectoriser.vocabulary

    def weights_to_dataframe(weights: np.ndarray) -> DataFrame:
        return samples.sparkSession.createDataFrame(
            pa.table({"token": vocabulary, "weight": weights[:-1]})
        )

    # `slots` holds the weight vector indices of a sample's tokens, plus the last index, which is the intercept's.
    vector = F.unwrap_udt("features")
    indices = F.zip_with(
        vector["indices"],
        vector["values"],
        lambda index, count: F.array_repeat(index, count.cast("int")),
    )
    indices = F.array_append(F.flatten(indices), len(vocabulary)).alias("slots")
    vectors = checkpoint(
        vectoriser.transform(samples).select("case", "outcome", indices)
    )
    labelled = vectors.withColumn("label", F.col("outcome"))
    weights = _solve_ridge(labelled, penalty, np.zeros(len(vocabulary) + 1))
    rare_weights = doc_freqs.join(
        weights_to_dataframe(weights), "token", "left_anti"
    ).select("token", F.lit(0.0).alias("weight"))
    converged = rare_weights.isEmpty()
    while not converged:
        residuals = _compute_sample_residuals(labelled, weights)
        updates = checkpoint(
            _steps(
                salted_join(occurrences, rare_weights, ["token"], "case"),
                residuals,
                penalty * samples.count(),
            )
        )
        rare_weights = updates.select(
            "token", (F.col("weight") + F.col("step")).alias("weight")
        )
        offsets = (
            salted_join(occurrences, rare_weights, ["token"], "case")
            .groupBy("case")
            .agg(F.sum("weight").alias("offset"))
        )
        label = F.col("outcome") - F.coalesce("offset", F.lit(0.0))
        labelled = checkpoint(
            vectors.join(offsets, "case", "left").withColumn("label", label)
        )
        weights = _solve_ridge(labelled, penalty, weights)
        converged = updates.filter(F.abs("step") > _CONVERGENCE_TOLERANCE).isEmpty()
    token_weights = doc_freqs.join(
        weights_to_dataframe(weights).union(rare_weights), "token"
    )
    return token_weights.withColumn("intercept", F.lit(float(weights[-1])))


def _solve_ridge(samples: DataFrame, penalty: float, weights: np.ndarray) -> np.ndarray:
    """Solve the ridge regression by conjugate gradients (Hestenes and Stiefel, 1952), starting from `weights`.

    Preconditioning by document frequency plus the penalty keeps the number of passes from growing with the
    row count. MLlib scales by the standard deviation alone, so it needs more passes as the rarest tokens get rarer.
    """
    counts = _sum_residuals(samples, F.lit(1.0), np.zeros(len(weights)))
    penalties = np.append(np.full(len(weights) - 1, penalty * counts[-1]), 0)
    neg_gradient = (
        _sum_residuals(samples, F.col("label"), weights) - penalties * weights
    )
    direction = preconditioned = neg_gradient / (counts + penalties)
    while np.abs(preconditioned).max() > _RESIDUAL_TOLERANCE:
        hessian_product = penalties * direction - _sum_residuals(
            samples, F.lit(0.0), direction
        )
        squared_norm = neg_gradient @ preconditioned
        step_size = squared_norm / (direction @ hessian_product)
        weights = weights + step_size * direction
        neg_gradient = neg_gradient - step_size * hessian_product
        preconditioned = neg_gradient / (counts + penalties)
        direction = (
            preconditioned + neg_gradient @ preconditioned / squared_norm * direction
        )
    return weights


def _sum_residuals(
    samples: DataFrame, label: Column, weights: np.ndarray
) -> np.ndarray:
    """Sum the sample residuals for each weight. Spark merges the partial sums, so only one vector is collected."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(weights))
        for batch in batches:
            repeated_residuals = _compute_batch_residuals(batch, weights).repeat(
                batch["slots"].value_lengths().to_numpy()
            )
            sums += np.bincount(
                batch["slots"].flatten().to_numpy(), repeated_residuals, len(weights)
            )
        nonzero_indices = np.flatnonzero(sums)
        yield pa.record_batch(
            [nonzero_indices, sums[nonzero_indices]], ["slot", "total"]
        )

    partial_sums = samples.select(
        "slots", label.cast("double").alias("label")
    ).mapInArrow(sum_partition, "slot bigint, total double")
    totals = partial_sums.groupBy("slot").agg(F.sum("total")).toArrow()
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), len(weights))


def _compute_sample_residuals(samples: DataFrame, weights: np.ndarray) -> DataFrame:
    def compute_residuals(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                [batch["case"], _compute_batch_residuals(batch, weights)],
                ["case", "residual"],
            )

    return samples.select("case", "slots", "label").mapInArrow(
        compute_residuals, "`case` bigint, residual double"
    )


def _compute_batch_residuals(batch: pa.RecordBatch, weights: np.ndarray) -> np.ndarray:
    """Return each sample's `label` minus the sum of the weights indexed by its `slots`."""
    sizes = batch["slots"].value_lengths().to_numpy()
    predictions = np.add.reduceat(
        weights[batch["slots"].flatten().to_numpy()], sizes.cumsum() - sizes
    )
    return batch["label"].to_numpy() - predictions


def _steps(
    occurrences: DataFrame, residuals: DataFrame, total_penalty: float
) -> DataFrame:
    """Compute each token's weight update (`step`).

    A sample's residual is split among its tokens, so all weights can be updated in parallel.
    """
    per_sample = (
        occurrences.groupBy("case")
        .agg(F.collect_list(F.struct("token", "weight")).alias("uses"))
        .join(residuals, "case")
    )
    step = (F.sum("residual") - total_penalty * F.col("weight")) / (
        F.sum("sharers") + total_penalty
    )
    exploded = per_sample.select(
        "residual", F.size("uses").alias("sharers"), F.inline("uses")
    )
    return exploded.groupBy("token", "weight").agg(step.alias("step"))
