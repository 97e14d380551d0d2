"""Fixtures for the tokenizer files and reference encoders from the ``tokenizers`` library."""

import pytest
from tokenizers import Tokenizer

from tallywatch.llm import jobs
from tallywatch.llm.vocabularies import tokenizer_path


@pytest.fixture(scope="session")
def byte_file() -> str:
    return tokenizer_path(jobs.BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_file() -> str:
    return tokenizer_path(jobs.WORD_TOKENIZER)


@pytest.fixture(scope="session")
def byte_ids(byte_file):
    tokenizer = Tokenizer.from_file(byte_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def word_round_trip(word_file):
    tokenizer = Tokenizer.from_file(word_file)

    def round_trip(text: str | None) -> tuple[list[int], str]:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        return ids, tokenizer.decode(ids, skip_special_tokens=False)

    return round_trip
