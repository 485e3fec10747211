"""Find tickers with highly correlated returns using random-hyperplane LSH (Charikar, 2002)."""

import math
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.numbers import has_variance
from quotemill.operators.joins import generate_candidate_pairs, salted_join
from quotemill.session import checkpoint

_QUARTER_DAYS = 92
_SIGNATURE_WORDS = 4
_MIN_BAND_BITS = 8
_TICKERS_PER_BUCKET = 4


def find_correlated_peers(
    returns: DataFrame,
    threshold: float = 0.85,
    recall: float = 0.99,
    min_returns: int = 40,
    seed: int = 42,
    band_bits: int | None = None,
) -> DataFrame:
    """Find ticker pairs per quarter whose centred returns have a cosine similarity of at least `threshold`.

    Reported similarities are exact. A pair at the threshold is found with probability `recall`, and more
    similar pairs with higher probability. Candidate pairs must match on at least one LSH band. Unless
    `band_bits` is given, band width grows with the ticker count to keep buckets small, and bands are added
    to maintain recall. Candidates are filtered by the Hamming distance of their 256-bit SimHash signatures
    before the full vectors are joined. That filter is allotted 10% of the false-negative budget.
    """
    vectors = checkpoint(_build_unit_vectors(returns, min_returns))
    if band_bits is None:
        max_ticker_count = (
            vectors.groupBy("quarter_start").count().agg(F.max("count")).first()[0] or 1
        )
        band_bits = max(
            _MIN_BAND_BITS, math.ceil(math.log2(max_ticker_count / _TICKERS_PER_BUCKET))
        )
    bit_mismatch_prob = math.acos(threshold) / math.pi
    filter_recall = 1 - (1 - recall) / 10
    num_bands = math.ceil(
        math.log(1 - recall / filter_recall)
        / math.log(1 - (1 - bit_mismatch_prob) ** band_bits)
    )
    signatures = checkpoint(
        vectors.select(
            "quarter_start",
            "ticker",
            _simhash_signature(F.col("vector"), _SIGNATURE_WORDS, 64, seed).alias(
                "sketch"
            ),
            _simhash_signature(F.col("vector"), num_bands, band_bits, seed + 1).alias(
                "bands"
            ),
        )
    )
    bucket_members = signatures.select(
        "quarter_start", "ticker", "sketch", F.posexplode("bands").alias("band", "bits")
    )

    expected_distance = 64 * _SIGNATURE_WORDS * bit_mismatch_prob
    max_distance = expected_distance + NormalDist().inv_cdf(filter_recall) * math.sqrt(
        expected_distance * (1 - bit_mismatch_prob)
    )
    hamming_distance = sum(
        F.bit_count(F.col("a.sketch")[i].bitwiseXOR(F.col("b.sketch")[i]))
        for i in range(_SIGNATURE_WORDS)
    )
    candidates = checkpoint(
        generate_candidate_pairs(
            bucket_members, ["quarter_start", "band", "bits"], "ticker"
        )
        .filter(hamming_distance <= max_distance)
        .select(
            "quarter_start",
            F.col("a.ticker").alias("ticker_a"),
            F.col("b.ticker").alias("ticker_b"),
        )
        .distinct()
    )

    with_vectors = candidates
    for side, other_side in ("ab", "ba"):
        side_vectors = vectors.withColumnsRenamed(
            {"ticker": f"ticker_{side}", "vector": side}
        )
        with_vectors = salted_join(
            with_vectors,
            side_vectors,
            ["quarter_start", f"ticker_{side}"],
            f"ticker_{other_side}",
        )
    cosine = F.aggregate(
        F.zip_with("a", "b", lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )
    return with_vectors.select(*candidates.columns, cosine.alias("similarity")).filter(
        F.col("similarity") >= threshold
    )


def _build_unit_vectors(returns: DataFrame, min_returns: int) -> DataFrame:
    """Build a unit vector of centred returns per ticker and quarter, indexed by day, with 0 for missing days."""
    quarter_start = F.trunc("trade_date", "quarter")
    returns_by_day = F.map_from_entries(
        F.collect_list(F.struct(F.datediff("trade_date", quarter_start), "day_return"))
    )

    def normalize_return(day: Column) -> Column:
        return F.coalesce(
            (F.try_element_at("by_day", day) - F.col("mean")) / F.col("length"),
            F.lit(0.0),
        )

    return (
        returns.groupBy("ticker", quarter_start.alias("quarter_start"))
        .agg(
            returns_by_day.alias("by_day"),
            F.avg("day_return").alias("mean"),
            F.sqrt(F.var_pop("day_return") * F.count("*")).alias("length"),
            ((F.count("*") >= min_returns) & has_variance("day_return")).alias(
                "eligible"
            ),
        )
        .filter("eligible")
        .withColumn(
            "vector",
            F.transform(
                F.sequence(F.lit(0), F.lit(_QUARTER_DAYS - 1)), normalize_return
            ),
        )
        .select("quarter_start", "ticker", "vector")
    )


def _simhash_signature(
    vector: Column, num_words: int, bits_per_word: int, seed: int
) -> Column:
    """Hash a vector to `num_words` integers of `bits_per_word` bits. Each bit is the sign of a random projection."""

    @F.arrow_udf("array<bigint>")
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        rng = np.random.default_rng(seed)
        matrix = vectors.flatten().to_numpy().reshape(-1, _QUARTER_DAYS)
        bit_values = np.left_shift(1, np.arange(bits_per_word, dtype=np.int64))
        packed_words = [
            (matrix @ rng.standard_normal((_QUARTER_DAYS, bits_per_word)) > 0)
            @ bit_values
            for _ in range(num_words)
        ]
        return pa.FixedSizeListArray.from_arrays(
            np.column_stack(packed_words).ravel(), num_words
        ).cast(pa.list_(pa.int64()))

    return hash_vectors(vector)
