"""A Parquet table stored as immutable version directories."""

import functools
import math
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from quotemill.sources import files
from quotemill.sources.tables import empty_dataframe

_MANIFEST_FILE = "_live"


class _Version(NamedTuple):
    number: int
    label: str

    @property
    def name(self) -> str:
        """The directory name of this version."""
        return f"{self.number:08d}-{self.label}"

    @property
    def builds_on(self) -> int:
        """The highest earlier version number that this version does not supersede."""
        if self.label == "full":
            return 0
        return (
            int(self.label.removeprefix("after-"))
            if self.label.startswith("after-")
            else self.number - 1
        )


@dataclass(frozen=True)
class VersionedTable:
    """A table where each write creates a numbered directory and commits it by updating a manifest.

    An interrupted write therefore leaves the previous state readable, and a job can read the state it
    is replacing. The table consists of its latest full snapshot plus subsequent increments, so the cost
    of an increment depends on its own size, not on the table's size or age. If `merge` is set, it reduces
    rows to one per key, and increments act as upserts. Concurrent writers are not supported. Old
    directories are never deleted; `superseded` lists them for a retention job.
    """

    spark: SparkSession
    path: str
    schema: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    max_folders: int = 24
    write_options: Mapping[str, str] = field(default_factory=dict)
    partition_by: Sequence[str] = ()

    def folders(self) -> list[str]:
        """Return the directories of the live versions, newest first."""
        return [self._folder(version) for version in self._live_versions()]

    def superseded(self) -> list[str]:
        """Return the directories that future reads no longer need, excluding any in-progress write."""
        live_versions = self._live_versions()
        older_versions = [
            version
            for version in _parse_versions(files.children(self.spark, self.path))
            if live_versions and version < live_versions[0]
        ]
        return [
            self._folder(version)
            for version in older_versions
            if version not in live_versions
        ]

    def next_version(self) -> int:
        """Return a version number higher than that of any committed write."""
        return _next_version_number(self._live_versions())

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Read the current rows, or return an empty DataFrame if nothing has been written.

        `key_filter` runs before the merge, so it must keep or drop all rows of a key together.
        """
        return self._scan(self._live_versions(), key_filter)

    def replace(self, df: DataFrame) -> DataFrame:
        """Write `df` as a full snapshot and return the saved rows."""
        return self._scan(self._write(df, "full", self._live_versions()))

    def add(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append an increment, which must have at most one row per key, and return the saved rows.

        Writing a stream's latest `batch_id` again supersedes the earlier attempt, so replays are idempotent.
        """
        live_versions = self._live_versions()
        label = (
            f"load-{_next_version_number(live_versions)}"
            if batch_id is None
            else f"batch-{batch_id}"
        )
        if len(live_versions) >= self.max_folders and live_versions[0].label != label:
            live_versions = self._fold(live_versions)
        return self._scan(self._write(df, label, live_versions)[:1])

    def _fold(self, live_versions: list[_Version]) -> list[_Version]:
        """Compact the newer versions into one.

        An older version is included only if it is no larger than the newer ones combined, so large
        versions are rarely rewritten.
        """
        sizes = [
            files.size(self.spark, self._folder(version)) for version in live_versions
        ]
        num_to_compact = len(live_versions) // 2 + 1
        while num_to_compact < len(live_versions) and sizes[num_to_compact] <= sum(
            sizes[:num_to_compact]
        ):
            num_to_compact += 1
        label = (
            f"after-{live_versions[num_to_compact].number}"
            if num_to_compact < len(live_versions)
            else "full"
        )
        return self._write(
            self._scan(live_versions[:num_to_compact]), label, live_versions
        )

    def _write(
        self, df: DataFrame, label: str, live_versions: list[_Version]
    ) -> list[_Version]:
        """Commit a new version, skipping directories left by interrupted writes, and return the live versions."""
        version = _Version(_next_version_number(live_versions), label)
        while files.exists(self.spark, self._folder(version)):
            version = _Version(version.number + 1, label)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.options(**self.write_options).partitionBy(*self.partition_by).parquet(
            self._folder(version)
        )
        live_versions = _get_live_versions([version, *live_versions])
        files.write_text_atomic(
            self.spark,
            f"{self.path}/{_MANIFEST_FILE}",
            "\n".join(version.name for version in live_versions),
        )
        return live_versions

    def _scan(
        self,
        versions: list[_Version],
        key_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        if not versions:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema)
        paths = map(self._folder, versions)
        # Spark's partition discovery supports only one root directory at a time.
        dfs = (
            map(reader.parquet, paths)
            if self.partition_by
            else [reader.parquet(*paths)]
        )
        df = functools.reduce(lambda left, right: left.unionByName(right), dfs)
        df = key_filter(df) if key_filter else df
        return (
            self.merge(df).select(df.columns)
            if self.merge and len(versions) > 1
            else df
        )

    def _folder(self, version: _Version) -> str:
        return f"{self.path}/{version.name}"

    def _live_versions(self) -> list[_Version]:
        """Return the live versions, newest first.

        If there is no manifest, fall back to listing the directories that have a `_SUCCESS` marker.
        """
        if manifest := files.read_text_file(
            self.spark, f"{self.path}/{_MANIFEST_FILE}"
        ):
            return _parse_versions(manifest.splitlines())
        versions = _parse_versions(files.children(self.spark, self.path))
        return _get_live_versions(
            [
                v
                for v in versions
                if files.exists(self.spark, f"{self._folder(v)}/_SUCCESS")
            ]
        )


def _parse_versions(names: list[str]) -> list[_Version]:
    matches = (re.fullmatch(r"(\d{8,})-(.+)", name) for name in names)
    return [_Version(int(match[1]), match[2]) for match in matches if match]


def _next_version_number(live_versions: list[_Version]) -> int:
    return live_versions[0].number + 1 if live_versions else 1


def _get_live_versions(completed_versions: list[_Version]) -> list[_Version]:
    live_by_label, max_number = {}, math.inf
    for version in sorted(completed_versions, reverse=True):
        if version.number <= max_number:
            live_by_label.setdefault(version.label, version)
            max_number = version.builds_on
    return list(live_by_label.values())
