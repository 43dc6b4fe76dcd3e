import pytest

from tests.llm.corpus import make_edge_case_documents, write_corpus


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"), documents=make_edge_case_documents()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))
