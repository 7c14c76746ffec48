"""Spark session fixtures for the corpus tests."""

import pytest


@pytest.fixture(scope="session")
def as_if_large(spark):
    """Return a session with automatic broadcast joins disabled to exercise the join strategies used at scale."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "0")
    return session
