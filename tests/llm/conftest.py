import os

import pytest

from tests.llm import corpus


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory):
    tables = (
        corpus.make_document_rows(),
        corpus.make_label_rows(),
        corpus.BENCHMARK_ROWS,
    )
    return corpus.write_corpus(tmp_path_factory.mktemp("odd-corpus"), *tables)


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    return corpus.write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(scope="session")
def sample_corpus():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(params=["sample_corpus", "odd_corpus", "empty_corpus"])
def any_corpus(request):
    return request.getfixturevalue(request.param)
