"""Shared fixtures for the corpus tests."""

import os

import pytest
import tokenizers

from hazeline.llm import joins
from hazeline.llm.tokenizer import Tokenizer, load_tokenizer


@pytest.fixture
def salted(monkeypatch) -> None:
    """Force the salted join strategy normally used for large inputs."""
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 2)


@pytest.fixture(scope="session")
def tokenizer(spark) -> Tokenizer:
    return load_tokenizer(spark)


@pytest.fixture(scope="session")
def library() -> tokenizers.Tokenizer:
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return tokenizers.Tokenizer.from_file(path)
