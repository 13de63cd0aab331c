import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from pricelake.llm.queries import WORD_TOKENIZER_FILE
from pricelake.llm.tokens import get_tokenizer_path


@pytest.fixture(scope="session")
def sample_corpus():
    """Path to a generated corpus of 1,000 documents."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_corpus():
    """Path to a generated corpus of 10,000 documents."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def word_tokenizer():
    return get_tokenizer_path(WORD_TOKENIZER_FILE)


@pytest.fixture(scope="session")
def plain_ids(word_tokenizer):
    """A reference encoder that gets a text's token IDs directly from the `tokenizers` library."""
    tokenizer = Tokenizer.from_file(str(word_tokenizer))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
