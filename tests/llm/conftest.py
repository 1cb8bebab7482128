import pytest
from hypothesis import settings

from tillhouse.runtime import session_settings

settings.register_profile("repeatable", derandomize=True)
settings.load_profile("repeatable")


@pytest.fixture
def tiny_batches(spark):
    """Reduce the Arrow batch size so that buckets span multiple batches, as they do in a large job."""
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}
    ):
        yield
