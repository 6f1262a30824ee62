"""Fixtures for the corpus operators."""

import pytest

from epimart.llm.frames import IN_MEMORY_SETTING


@pytest.fixture
def no_broadcasts(spark, configure):
    """Disable broadcasts so every join takes the shuffle path used for large lookup tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set(IN_MEMORY_SETTING, "-1")
    yield
    spark.conf.unset(IN_MEMORY_SETTING)


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    if request.param == "shuffled":
        request.getfixturevalue("no_broadcasts")
