import os

import pytest
from tokenizers import Tokenizer

from tideline.llm.tokenizer import read_vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return read_vocabulary()


@pytest.fixture(scope="session")
def encode(vocabulary):
    """Return a reference encoder that tokenizes a whole text with the `tokenizers` library."""
    tokenizer = Tokenizer.from_str(vocabulary)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
