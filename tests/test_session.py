"""Tests for intermediate output paths and partition counts."""

import tempfile
from unittest.mock import Mock

import pytest

from quotemill import session


def make_mock_session(master: str, configured_dir: str | None) -> Mock:
    """Create a mock SparkSession whose SparkContext has no checkpoint directory set yet."""
    spark = Mock()
    context = spark.sparkContext
    (
        spark.conf.get.return_value,
        context.master,
        context.getCheckpointDir.return_value,
    ) = (configured_dir, master, None)
    context.setCheckpointDir.side_effect = (
        lambda path: context.getCheckpointDir.configure_mock(return_value=path)
    )
    return spark


def test_run_paths_are_unique_under_configured_checkpoint_dir():
    spark = make_mock_session("yarn", "hdfs://shared/folder/")
    first_path, second_path = (session.unique_run_path(spark, "job") for _ in range(2))
    assert first_path != second_path and first_path.startswith(
        "hdfs://shared/folder/job-"
    )


def test_run_path_falls_back_to_temp_dir_only_in_local_mode(tmp_path, monkeypatch):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    assert session.unique_run_path(
        make_mock_session("local[2]", None), "job"
    ).startswith(str(tmp_path))
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            session.unique_run_path(make_mock_session(master, None), "job")


def test_partition_count_scales_with_data_size_up_to_configured_limit(spark):
    with session.shuffle_partitions(spark, 5000):
        assert (
            session.partition_count(spark.range(10))
            == spark.sparkContext.defaultParallelism
        )
        assert session.partition_count(spark.range(10**13)) == 5000
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
