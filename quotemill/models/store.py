"""Persist fitted forests in a table so that new bars can be scored without retraining."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.models.features import FEATURE_COLUMNS
from quotemill.models.fitting import DEFAULT_MODEL, Model, per_group, report_failures
from quotemill.models.trees import DEFAULT_SETTINGS, Forest, ForestSettings
from quotemill.schemas import BAR_KEY
from quotemill.session import spread
from quotemill.sources import files
from quotemill.sources.tables import empty_dataframe
from quotemill.sources.versioned import VersionedTable

# A forest's arrays are stored as little-endian bytes with these dtypes.
_ARRAY_TYPES = {
    "roots": "<i4",
    "feature": "i1",
    "value": "<f8",
    "left": "<i4",
    "importance": "<f8",
}
_FOREST_SCHEMA = "trained_through date, " + ", ".join(
    f"`{name}` binary" for name in _ARRAY_TYPES
)
_SCORED_SCHEMA = "ticker string, trade_date date, close double, trained_through date, prediction double"

# Keep row groups small: a forest is about 1 MB, and readers and writers buffer a whole row group in memory.
# Cap the records per file because all tickers in a file are scored by the same task.
_WRITE_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "4",
    "compression": "zstd",
    "maxRecordsPerFile": "128",
}


class ModelStore:
    """A table with one row per ticker: its forest and `trained_through`, the date of its last training target."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"ticker string, {_FOREST_SCHEMA}, error string"
        self._spark = spark
        self._table = VersionedTable(spark, path, schema, write_options=_WRITE_OPTIONS)

    def fit(
        self, train_df: DataFrame, settings: ForestSettings = DEFAULT_SETTINGS
    ) -> None:
        """Fit a forest for each ticker in `train_df` and overwrite the store."""

        def fit_and_serialise(group: pa.Table) -> dict:
            row = _serialise_forest(Model(settings=settings).fit(group)) | {
                "trained_through": group["target_date"][-1].as_py()
            }
            return {name: [value] for name, value in row.items()}

        report_failures(
            self._table.replace(per_group(train_df, fit_and_serialise, _FOREST_SCHEMA))
        )

    def score(self, features: DataFrame) -> DataFrame:
        """Return a `prediction` for every feature row whose ticker has a stored forest.

        The forests are much larger than the feature rows, so they are never shuffled. Rows are grouped by
        the file containing their forest, and a task reads that file once, one row group at a time.
        """
        folders = self._table.folders()
        if not folders:
            return empty_dataframe(self._spark, _SCORED_SCHEMA)
        open_file = files.make_file_opener(self._spark, folders[0])

        def score_file(group: pa.Table) -> pa.Table:
            scored = []
            with open_file(group["file_name"][0].as_py()) as stream:
                parquet_file = pq.ParquetFile(stream)
                for row_group_index in range(parquet_file.num_row_groups):
                    for model_row in parquet_file.read_row_group(
                        row_group_index, use_threads=False
                    ).to_pylist():
                        ticker_rows = group.filter(
                            pc.equal(
                                group["ticker"],
                                pa.scalar(model_row["ticker"], pa.string()),
                            )
                        )
                        if len(ticker_rows):
                            predictions = _deserialise_forest(model_row).predict(
                                DEFAULT_MODEL.matrix(ticker_rows)
                            )
                            scored.append(
                                ticker_rows.append_column(
                                    "prediction", pa.array(predictions)
                                )
                            )
            return pa.concat_tables(scored).select(
                [*BAR_KEY, "close", "trained_through", "prediction"]
            )

        forests = (
            self._spark.read.schema(self._table.schema)
            .parquet(folders[0])
            .filter(F.col("error").isNull())
        )
        model_files = forests.select("ticker", "trained_through", "_metadata.file_name")
        scoring_input = features.select(
            *BAR_KEY, *(F.col(name).cast("double") for name in FEATURE_COLUMNS)
        ).join(model_files, "ticker")
        by_file = spread(scoring_input, "file_name", tasks_per_core=2).groupBy(
            "file_name"
        )
        return by_file.applyInArrow(score_file, _SCORED_SCHEMA)


def _serialise_forest(forest: Forest) -> dict[str, bytes]:
    return {
        name: getattr(forest, name).astype(dtype).tobytes()
        for name, dtype in _ARRAY_TYPES.items()
    }


def _deserialise_forest(arrays: dict[str, bytes]) -> Forest:
    return Forest(
        **{
            name: np.frombuffer(arrays[name], dtype)
            for name, dtype in _ARRAY_TYPES.items()
        }
    )
