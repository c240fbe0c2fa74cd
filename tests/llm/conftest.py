"""Fixtures for the corpus tests."""

import os

import pytest

from habitline.llm import joins
from habitline.llm.queries import TOKENIZER_FILE


@pytest.fixture(params=["broadcast", "sieve", "shuffle"])
def either_join(request, monkeypatch):
    """Run a test with each join strategy: broadcast, Bloom filter and full shuffle."""
    if request.param != "broadcast":
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    if request.param == "shuffle":
        monkeypatch.setattr(joins, "MAX_SIEVED_FINDINGS", -1)


@pytest.fixture(scope="session")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
