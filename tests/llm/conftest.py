import pytest

from widescore.llm import components, frames, hot_keys


@pytest.fixture
def beyond_broadcast(monkeypatch, configure):
    """Force large-table query plans on small inputs: use shuffle joins instead of broadcasts, and salt hot keys."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    for module in (components, frames, hot_keys):
        monkeypatch.setattr(module, "MAX_BROADCAST_ROWS", -1)
    for module in (components, hot_keys):
        monkeypatch.setattr(module, "MIN_SLICE_ROWS", 8)
