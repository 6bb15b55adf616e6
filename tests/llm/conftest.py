import pytest

from lanewatch.llm import fingerprints, packed


@pytest.fixture
def relayed(monkeypatch):
    """Force relay routing on small inputs by making buckets outnumber addresses and tasks."""
    monkeypatch.setattr(fingerprints, "_TEXT_BYTES_PER_BUCKET", 1000)
    monkeypatch.setattr(packed, "MAX_ADDRESSES", 3)
    monkeypatch.setattr(packed, "MAX_TASKS", 4)
