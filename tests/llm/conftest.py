"""Tokenizer fixtures for the corpus operator tests."""

import pytest
from tokenizers import Tokenizer

from tillhouse.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tillhouse.llm.tokenizing import get_tokenizer_path


@pytest.fixture(scope="session", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def tokenizer(request):
    """Parametrize a test over the tokenizer file paths."""
    return get_tokenizer_path(request.param)


@pytest.fixture(scope="session")
def encode(tokenizer):
    """Return a function that encodes a full text to reference token IDs with the ``tokenizers`` library."""
    reference_tokenizer = Tokenizer.from_file(tokenizer)
    reference_tokenizer.encode_special_tokens = True
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
