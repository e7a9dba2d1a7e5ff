import pytest

from tallygrid.llm import shards


@pytest.fixture(autouse=True)
def small_shards(monkeypatch):
    """Reduce the shard size so the sample corpus spans many shards, like a production corpus."""
    monkeypatch.setattr(shards, "SHARD_BYTES", 200_000)
