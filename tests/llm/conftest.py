import pytest
import tiktoken

from leadflow.llm.vocabulary import SPLIT_PATTERN, Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(scope="session")
def whole_text_encoder(vocabulary) -> tiktoken.Encoding:
    """Return a reference encoder that tokenizes text without chunking."""
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
