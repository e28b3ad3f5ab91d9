import pytest

from tests.support import settings
from wardlight.operators.lookup import BROADCAST_BYTES_SETTING
from wardlight.operators.ordered import SLICE_ROWS_SETTING


@pytest.fixture
def as_if_large(spark):
    """Simulate a large dataset: disable broadcast joins and treat groups over 50 rows as too large for a single task."""
    overrides = {
        BROADCAST_BYTES_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        SLICE_ROWS_SETTING: "50",
    }
    with settings(spark, overrides):
        yield
