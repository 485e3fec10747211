"""Shared streaming infrastructure: checkpointing, upsert tables, and replaying tables as micro-batches."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotemill.operators.ordering import keep_latest
from quotemill.session import partition_count, unique_run_path, shuffle_partitions
from quotemill.sources import files
from quotemill.sources.tables import read_table, stream_table
from quotemill.sources.versioned import VersionedTable


class StreamJob(ABC):
    """Base class for a streaming job that stores its checkpoint and tables in one directory.

    Spark replays an interrupted micro-batch on restart. Table writes are keyed by batch ID, so a
    replay supersedes the earlier attempt.
    """

    # Names of the streaming input tables, in the order that `prepare` receives them.
    sources: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to the input streams."""

    @abstractmethod
    def save(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one prepared micro-batch to the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    def start(
        self, landing_dir: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume streaming the files in `<landing_dir>/<source>`.

        Run every `trigger_interval` if given; otherwise process all available data and stop.
        """
        streams = [
            stream_table(self.spark, f"{landing_dir}/{name}", name)
            for name in self.sources
        ]
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self.save)
        )
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", f"{self.folder}/progress").start()


class UpsertTable:
    """A table with one row per key, where each micro-batch upserts the rows it changed."""

    def __init__(self, spark: SparkSession, path: str, key: str, schema: str):
        self._key = key
        self._table = VersionedTable(
            spark,
            path,
            f"{schema}, batch_id bigint",
            lambda df: keep_latest(df, [key], "batch_id"),
        )

    def publish(self, df: DataFrame, batch_id: int) -> None:
        """Upsert the rows of `df` by key."""
        self._table.add(
            df.withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id
        )

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the latest row for each key, optionally restricted to `keys`."""
        key_filter = (
            None
            if keys is None
            else lambda df: df.join(keys.select(self._key), self._key, "left_semi")
        )
        return self._table.read(key_filter).drop("batch_id")


def replay(job: StreamJob, data_dir: str, batches: int = 3) -> DataFrame:
    """Replay the full source tables through a job and return its result.

    Rows are hashed into batches regardless of event time, so most of them arrive late. The batches land
    one at a time; the job stops after each and restarts from its checkpoint.
    """
    spark = job.spark
    run_dir = unique_run_path(job.spark, "replay")
    tables = {name: read_table(spark, data_dir, name) for name in job.sources}
    num_partitions = max(map(partition_count, tables.values()))
    for name in tables:
        files.make_folder(spark, f"{run_dir}/landed/{name}")
    for batch_index in range(batches):
        for name, df in tables.items():
            # Filtering is pipelined, whereas a write partitioned by batch would sort entire input splits.
            batch_df = df.filter(
                F.pmod(F.xxhash64(df.columns[0]), batches) == batch_index
            )
            if not batch_df.isEmpty():
                staging_dir = f"{run_dir}/waiting/{name}/{batch_index}"
                batch_df.write.parquet(staging_dir)
                files.move(spark, staging_dir, f"{run_dir}/landed/{name}/{batch_index}")
        with shuffle_partitions(spark, num_partitions):
            query = job.start(f"{run_dir}/landed")
        query.awaitTermination()
    return job.read()
