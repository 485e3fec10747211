"""Batch and streaming readers for the landed input tables."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table's Parquet file or directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read several tables and return them in the order requested."""
    return [read_table(spark, data_dir, name) for name in table_names]


def stream_table(
    spark: SparkSession,
    landing_dir: str,
    table_name: str,
    files_per_batch: int = 10_000,
) -> DataFrame:
    """Stream Parquet files from `landing_dir` and its subdirectories, using the table's declared schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.option("recursiveFileLookup", "true").parquet(landing_dir)


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return spark.createDataFrame([], schema).filter("false")
