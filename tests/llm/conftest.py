"""Shared tokenizer and sample corpus fixtures for the LLM tests."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

import pytest
from hypothesis import settings
from tokenizers import Encoding, Tokenizer

from starloom.llm.bpe import Encoder, Vocabulary

settings.register_profile("repeatable", deadline=None, database=None, derandomize=True)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def corpus_dir(data_dir: Path) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(scope="session")
def encoder(vocabulary: Vocabulary) -> Encoder:
    return Encoder(vocabulary)


@pytest.fixture(scope="session")
def tokenize(vocabulary: Vocabulary) -> Callable[[str | None], Encoding]:
    """Return a reference function that encodes a whole text using only ``tokenizers``."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False)
