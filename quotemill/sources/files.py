"""File system operations that Spark's writers lack, such as exact file names and atomic replacement."""

import contextlib
import re
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(status.getPath().getName() for status in statuses)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to `target`, which must not already exist."""
    fs, hadoop_path = _resolve_path(spark, source)
    if exists(spark, target) or not fs.rename(
        hadoop_path, _resolve_path(spark, target)[1]
    ):
        raise OSError(f"Cannot move {source} to {target}")


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    fs, hadoop_path = _resolve_raw_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with contextlib.closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, atomically replacing any existing file."""
    fs, target = _resolve_raw_path(spark, path)
    temp_path = target.suffix(f".{uuid.uuid4().hex}.unfinished")
    with contextlib.closing(fs.create(temp_path)) as stream:
        stream.write(text.encode())
    _replace(spark, fs, temp_path, target)


def file_exists(spark: SparkSession, folder: str, file_name: Column) -> Column:
    """Check on the executors whether `file_name` exists in `folder`. Null names yield false without a lookup."""
    uri = _arrow_uri(spark, folder)

    @F.arrow_udf("boolean")
    def check_exists(names: pa.Array) -> pa.Array:
        fs, root = arrow_fs.FileSystem.from_uri(uri)
        exists_flags = [
            bool(name) and fs.get_file_info(f"{root}/{name}").is_file
            for name in names.to_pylist()
        ]
        return pa.array(exists_flags, pa.bool_())

    return check_exists(file_name)


def make_file_opener(
    spark: SparkSession, folder: str
) -> Callable[[str], pa.NativeFile]:
    """Return a function that tasks can call to open a named file in `folder` for reading."""
    uri = _arrow_uri(spark, folder)

    def open_file(name: str) -> pa.NativeFile:
        fs, root = arrow_fs.FileSystem.from_uri(uri)
        return fs.open_input_file(f"{root}/{name}")

    return open_file


def write_files(files: DataFrame, folder: str) -> None:
    """Write each (`file_name`, `content`) row as a file on the executors.

    Each file is written to a hidden temporary path and then renamed, so readers never see partial
    content. Writes are idempotent, so task retries are safe.
    """
    make_folder(files.sparkSession, folder)
    uri = _arrow_uri(files.sparkSession, folder)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = arrow_fs.FileSystem.from_uri(uri)
        for batch in batches:
            for name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
                if "/" in name:
                    raise ValueError(f"{name!r} is not a file name")
                temp_path = f"{root}/.{uuid.uuid4().hex}.unfinished"
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                fs.move(temp_path, f"{root}/{name}")
            yield batch.select(["file_name"])

    written_files = files.select("file_name", "content").mapInArrow(
        write_batches, "file_name string"
    )
    written_files.write.format("noop").mode("append").save()


def write_document(
    lines: DataFrame, sort_columns: list[str], path: str, header: str, footer: str
) -> None:
    """Write the `line` column, ordered by `sort_columns`, as a single UTF-8 file with `header` and `footer`.

    Tasks sort and write ranges of lines in parallel. The part files are then concatenated and the
    result is renamed to `path`, replacing any existing file.
    """
    spark = lines.sparkSession
    hadoop = spark._jvm.org.apache.hadoop
    fs, target = _resolve_raw_path(spark, path)
    staging = hadoop.fs.Path(target.getParent(), f"_staging-{uuid.uuid4().hex}")
    try:
        lines.orderBy(*sort_columns).select("line").write.text(
            staging.toString(), compression="none"
        )
        for name, text in (("head", header), ("tail", footer), ("whole", "")):
            with contextlib.closing(fs.create(hadoop.fs.Path(staging, name))) as stream:
                stream.write(text.encode())
        part_names = [
            name
            for name in children(spark, staging.toString())
            if name.startswith("part-")
        ]
        parts = [
            hadoop.fs.Path(staging, name) for name in ("head", *part_names, "tail")
        ]
        merged_path = hadoop.fs.Path(staging, "whole")
        _concat_parts(
            spark,
            fs,
            [part for part in parts if fs.getFileStatus(part).getLen()],
            merged_path,
        )
        _replace(spark, fs, merged_path, target)
    finally:
        fs.delete(staging, True)


def _concat_parts(spark: SparkSession, system, parts: list, whole) -> None:
    """Concatenate `parts` into `whole`. HDFS relinks blocks without moving data; object stores require a copy."""
    hadoop = spark._jvm.org.apache.hadoop
    if system.hasPathCapability(whole, "fs.capability.paths.concat"):
        system.concat(whole, _java_array(spark, hadoop.fs.Path, parts))
        return
    with contextlib.closing(system.create(whole)) as sink:
        for part in parts:
            with contextlib.closing(system.open(part)) as source:
                hadoop.io.IOUtils.copyBytes(source, sink, system.getConf(), False)


def _replace(spark: SparkSession, system, source, target) -> None:
    """Rename `source` over `target`. POSIX overwrites by default; HDFS and object stores need the OVERWRITE option."""
    if system.isDirectory(target):
        raise IsADirectoryError(target.toString())
    if not system.rename(source, target):
        package = spark._jvm.org.apache.hadoop.fs
        overwrite = _java_array(
            spark, package.Options.Rename, [package.Options.Rename.OVERWRITE]
        )
        package.FileContext.getFileContext(system.getUri(), system.getConf()).rename(
            source, target, overwrite
        )


def _java_array(spark: SparkSession, element_type, values: list):
    array = spark.sparkContext._gateway.new_array(element_type, len(values))
    for index, value in enumerate(values):
        array[index] = value
    return array


def _resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop file system and fully qualified path that Spark would use for `path`."""
    hadoop_path = _hadoop_class(spark, "Path")(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def _resolve_raw_path(spark: SparkSession, path: str):
    """Like `_resolve_path`, but bypass local checksum files, which cannot be renamed atomically with the data."""
    fs, hadoop_path = _resolve_path(spark, path)
    if fs.getScheme() == "file":
        fs = (
            _hadoop_class(spark, "FileSystem").getLocal(fs.getConf()).getRawFileSystem()
        )
    return fs, hadoop_path


def _hadoop_class(spark: SparkSession, name: str):
    """Look up a Hadoop class by its fully qualified name, which takes one JVM call instead of one per package."""
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _arrow_uri(spark: SparkSession, folder: str) -> str:
    """Return a PyArrow-compatible URI for `folder`, since Python workers cannot call Hadoop."""
    return re.sub(
        "^s3[an]:", "s3:", _resolve_path(spark, folder)[1].toUri().toASCIIString()
    )
