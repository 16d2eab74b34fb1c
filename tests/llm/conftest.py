"""Model and tokenizer fixtures shared by the LLM tests."""

import os

import pytest

from loanloom.llm.crf import Tagger
from loanloom.llm.pii import fit_standard_tagger


@pytest.fixture(scope="session")
def tagger() -> Tagger:
    return fit_standard_tagger()


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]
