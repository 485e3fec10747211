"""Return correlations for given ticker pairs, without shuffling a copy of each history for every pair."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.numbers import TOLERANCE
from quotemill.operators.joins import salted_join
from quotemill.operators.ordering import with_global_row_number
from quotemill.session import checkpoint

BLOCK_TICKERS = 512

_PAIR_BATCH_SIZE = 1024
_BLOCK_PAIR_KEY = ("block_a", "block_b")


def correlate_pairs(
    pairs: DataFrame,
    returns: DataFrame,
    min_days: int = 20,
    block_size: int = BLOCK_TICKERS,
) -> DataFrame:
    """Add `shared_days` (days on which both have a return) and `correlation` to each (`ticker_a`, `ticker_b`).

    Tickers are split into blocks, ordered by the minimum of the ticker and its partners so that cliques
    stay together. One task handles all pairs between two blocks and receives each required history once.
    `pairs` is evaluated more than once.
    """
    edges = (
        pairs.select("ticker_a", "ticker_b")
        .union(pairs.select("ticker_b", "ticker_a"))
        .toDF("ticker", "partner")
    )
    paired_tickers = checkpoint(
        edges.groupBy("ticker").agg(F.least("ticker", F.min("partner")).alias("lowest"))
    )
    block_id = F.floor((F.col("place") - 1) / block_size)
    blocks = with_global_row_number(
        paired_tickers, ["lowest", "ticker"], "place"
    ).select("ticker", block_id)
    blocked_pairs = salted_join(
        pairs, blocks.toDF("ticker_a", "block_a"), ["ticker_a"], "ticker_b"
    )
    blocked_pairs = checkpoint(
        salted_join(
            blocked_pairs, blocks.toDF("ticker_b", "block_b"), ["ticker_b"], "ticker_a"
        )
    )

    required_tickers = (
        blocked_pairs.select(
            *_BLOCK_PAIR_KEY, F.explode(F.array("ticker_a", "ticker_b"))
        )
        .toDF(*_BLOCK_PAIR_KEY, "ticker")
        .distinct()
    )
    series = F.collect_list(
        F.struct(F.unix_date("trade_date").alias("day"), "day_return")
    ).alias("series")
    histories = (
        returns.join(paired_tickers, "ticker", "left_semi")
        .groupBy("ticker")
        .agg(series)
        .join(required_tickers, "ticker")
    )
    pair_columns = pairs.columns

    def correlate_group(group_pairs: pa.Table, group_histories: pa.Table) -> pa.Table:
        matrix = _build_return_matrix(group_histories)
        tickers = group_histories["ticker"].combine_chunks()
        row_indices = [
            pc.index_in(group_pairs[name], tickers).fill_null(-1).to_numpy()
            for name in ("ticker_a", "ticker_b")
        ]
        batches = np.array_split(
            np.array(row_indices), -(-len(group_pairs) // _PAIR_BATCH_SIZE), axis=1
        )
        shared_days, values = map(
            np.concatenate, zip(*(_pearson(matrix[a], matrix[b]) for a, b in batches))
        )
        correlations = pa.array(
            values, mask=(shared_days < min_days) | np.isnan(values)
        )
        return (
            group_pairs.select(pair_columns)
            .append_column("shared_days", [shared_days])
            .append_column("correlation", correlations)
        )

    schema = f"{pairs.schema.toDDL()}, shared_days bigint, correlation double"
    return (
        blocked_pairs.groupBy(*_BLOCK_PAIR_KEY)
        .cogroup(histories.groupBy(*_BLOCK_PAIR_KEY))
        .applyInArrow(correlate_group, schema)
    )


def _build_return_matrix(histories: pa.Table) -> np.ndarray:
    """Build a ticker-by-day matrix, with NaN for missing returns and a final all-NaN row for unknown tickers."""
    series = histories["series"].combine_chunks()
    observations = series.flatten()
    days, day_indices = np.unique(
        observations.field("day").to_numpy(), return_inverse=True
    )
    matrix = np.full((len(series) + 1, len(days)), np.nan)
    matrix[pc.list_parent_indices(series).to_numpy(), day_indices] = observations.field(
        "day_return"
    ).to_numpy()
    return matrix


def _pearson(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's shared day count and the correlation over those days (NaN if either side is constant)."""
    is_shared = ~np.isnan(left) & ~np.isnan(right)
    shared_days = is_shared.sum(axis=1)

    def normalize(values: np.ndarray) -> np.ndarray:
        value_range = values.max(1, where=is_shared, initial=-np.inf) - values.min(
            1, where=is_shared, initial=np.inf
        )
        centred = np.where(
            is_shared,
            values
            - (values.sum(1, where=is_shared) / np.maximum(shared_days, 1))[:, None],
            0,
        )
        return (
            centred
            / np.where(
                value_range > TOLERANCE, np.linalg.norm(centred, axis=1), np.nan
            )[:, None]
        )

    return shared_days, (normalize(left) * normalize(right)).sum(axis=1)
