import pytest

from emberfit.llm import corpus
from emberfit.operators import joins, skew


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure("spark.sql.shuffle.partitions", 3)


@pytest.fixture
def as_on_a_cluster(configure, monkeypatch):
    """Disable broadcasts and partition coalescing, salt hot keys, and use small Arrow batches."""
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", -1)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 20)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
