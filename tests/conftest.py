"""Shared fixtures for the Spark session, config overrides and test data."""

import pytest

from quotemill.session import build_session
from tests.helpers import get_data_dir
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in reversed(original_settings.items()):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def computed(spark, configure, monkeypatch):
    """Capture DataFrames checkpointed or written during the test, since the result's lineage omits their plans."""
    configure(
        {
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.sql.debug.maxToStringFields": "1000",
        }
    )
    captured_dfs, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    original_write = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: captured_dfs.append(df) or original_checkpoint(df),
    )
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: captured_dfs.append(df) or original_write(df)),
    )
    return captured_dfs


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Write the edge-case tables and return their directory. Parsing their schemas requires an active session."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, configure, odd_dir):
    """Provide the sample and edge-case datasets, each with Spark settings that must not affect results."""
    if request.param == "sample":
        configure(
            {
                "spark.sql.session.timeZone": "Asia/Kathmandu",
                "spark.sql.ansi.enabled": "false",
            }
        )
        return get_data_dir("sf0.001")
    configure(
        {
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    return odd_dir
