"""Fixture that disables automatic broadcast joins to simulate large tables."""

import pytest

from cashcycle.session import temporary_setting


@pytest.fixture
def nothing_is_small(spark):
    with temporary_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield
