"""Fixtures for the corpus tests."""

import pytest

from tapeline.llm.corpus import MAX_BROADCAST_SETTING
from tests.support import override_spark_conf


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcast joins so that small tables use the join strategies meant for large ones."""
    no_broadcast_conf = {
        MAX_BROADCAST_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with override_spark_conf(spark, no_broadcast_conf):
        yield
