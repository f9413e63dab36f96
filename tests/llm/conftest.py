import pytest

from sector_uptake.llm.jobs import BYTE_VOCABULARY, WORD_VOCABULARY
from sector_uptake.llm.tokenizing import SharedTokenizer, resolve_tokenizer_path


@pytest.fixture(scope="session")
def byte_tokenizer(spark):
    return SharedTokenizer(spark, resolve_tokenizer_path(BYTE_VOCABULARY))


@pytest.fixture(scope="session")
def word_tokenizer(spark):
    return SharedTokenizer(spark, resolve_tokenizer_path(WORD_VOCABULARY))
