"""Shared corpus fixtures for the text operator tests."""

import pytest

from platetrace.llm import byte_bpe
from platetrace.llm.queries import BYTE_BPE_FILE, tokenizer_path
from tests.llm import corpora


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory, small_dir: str) -> str:
    """Realistic documents and pages, plus null, empty, oversized and other edge cases."""
    return corpora.write(
        tmp_path_factory.mktemp("odd-corpus"),
        **corpora.make_edge_case_tables(small_dir)
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Corpus in which every table is empty."""
    return corpora.write(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(scope="session")
def vocabulary() -> byte_bpe.Vocabulary:
    return byte_bpe.Vocabulary.from_file(tokenizer_path(BYTE_BPE_FILE))
