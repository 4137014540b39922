"""Fixtures for the corpus operator tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from skyledger.llm.queries import TOKENIZER_FILE


@pytest.fixture
def tokenizer() -> Tokenizer:
    """Load the tokenizer used by the queries."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of the tokenizer files")
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)))
