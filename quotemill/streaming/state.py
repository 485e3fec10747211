"""Stateful streaming operators that reduce rows map-side, before the shuffle, to limit skew from hot keys."""

from collections.abc import Iterator, Sequence
from operator import itemgetter

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Close and volume pass through pandas as strings to keep nulls distinct from NaN and preserve integer precision.
_BAR_TYPES = {"day": "int", "seq": "bigint", "close": "string", "volume": "string"}


def track_latest_quotes(quotes: DataFrame, num_bars: int) -> DataFrame:
    """Keep each ticker's latest `num_bars` bars in state, and emit all of them whenever they change.

    The row with the highest `seq` is kept for each day. An evicted day can never re-enter, so the state
    is bounded without a watermark, and the result does not depend on arrival order.
    """

    def reduce_partition(pdf_iter: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in pdf_iter:
            bars = pdf.sort_values(["day", "seq"], ascending=False).drop_duplicates(
                ["ticker", "day"]
            )
            yield bars.groupby("ticker", sort=False).head(num_bars)

    def update_state(
        key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        bars = previous_bars = list(zip(*state.get)) if state.exists else []
        for pdf in pdf_iter:
            new_bars = zip(*(pdf[name].tolist() for name in _BAR_TYPES))
            bars_by_day = {
                bar[0]: bar for bar in sorted([*new_bars, *bars], key=itemgetter(0, 1))
            }
            bars = list(bars_by_day.values())[-num_bars:]
        if bars != previous_bars:
            columns = dict(zip(_BAR_TYPES, map(list, zip(*bars))))
            state.update(tuple(columns.values()))
            yield pd.DataFrame({"ticker": key[0], **columns})

    typed_cols = [F.col(name).cast(dtype) for name, dtype in _BAR_TYPES.items()]
    bars_df = quotes.withColumn("day", F.unix_date("trade_date")).select(
        "ticker", *typed_cols
    )
    state_schema = ", ".join(
        f"{name} array<{dtype}>" for name, dtype in _BAR_TYPES.items()
    )
    return (
        bars_df.mapInPandas(reduce_partition, bars_df.schema)
        .groupBy("ticker")
        .applyInPandasWithState(
            update_state,
            bars_df.schema,
            state_schema,
            "update",
            GroupStateTimeout.NoTimeout,
        )
        .withColumn("trade_date", F.date_from_unix_date("day"))
        .select(
            "ticker",
            "trade_date",
            "seq",
            F.col("close").cast("double"),
            F.col("volume").cast("bigint"),
        )
    )


def deduplicate_stream(stream: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on `key_cols` with no watermark. Rows with the same key are assumed to be identical."""

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(reduce_partition, stream.schema).dropDuplicates(
        list(key_cols)
    )
