"""Shared corpus and vocabulary fixtures for the LLM tests."""

import os

import pytest

from tests.llm.corpus import make_edge_case_rows, write_documents


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return write_documents(tmp_path_factory.mktemp("odd"), make_edge_case_rows())


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_documents(tmp_path_factory.mktemp("empty"), [])


@pytest.fixture(scope="session")
def sample_corpus(medium_panel):
    return medium_panel


@pytest.fixture(params=["sample", "odd", "empty"])
def corpus(request):
    """Parametrise a test over the sample, edge-case and empty corpora."""
    return request.getfixturevalue(f"{request.param}_corpus")


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
