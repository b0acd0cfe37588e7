import pytest

from tests.llm.samples import write_dirty_corpus
from tillwind.session import default_settings


@pytest.fixture(scope="session")
def corpus(sample_data, tmp_path_factory) -> str:
    return write_dirty_corpus(sample_data, tmp_path_factory.mktemp("corpus"))


@pytest.fixture
def small_broadcasts(spark):
    """Fail any job that broadcasts far more than Spark's 10 MB auto-broadcast threshold."""
    with default_settings(spark, {"spark.sql.maxBroadcastTableSize": "24m"}):
        yield
