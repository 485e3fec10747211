"""Fixtures that configure Spark to choose the query plans it would use for large tables."""

import pytest


@pytest.fixture
def no_broadcasts(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
