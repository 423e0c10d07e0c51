import os
from pathlib import Path

import pytest

from tests.conftest import TEST_DATASETS
from tests.llm.corpus import make_edge_case_corpus, write_corpus


@pytest.fixture(scope="session", params=["handmade", "empty", *TEST_DATASETS])
def corpus_dir(request, tmp_path_factory):
    """Return a corpus directory, parametrized over the edge-case, empty and stored datasets."""
    if request.param in TEST_DATASETS:
        return str(Path(os.environ["TEST_DATA_DIR"], request.param))
    tables = make_edge_case_corpus() if request.param == "handmade" else {}
    return write_corpus(tmp_path_factory.mktemp("corpus"), **tables)
