"""Fixtures for scalability tests, which exercise code paths used only for large tables."""

import pytest


@pytest.fixture(autouse=True)
def without_broadcasts(set_conf):
    """Disable automatic broadcast joins to simulate large tables."""
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
