import os
from pathlib import Path

import pytest

from cinelake.llm.queries import TOKENIZER_FILE
from tests.llm.corpus import make_edge_case_documents, documents
from tests.support import read_rows


@pytest.fixture(scope="session")
def awkward_rows():
    return make_edge_case_documents()


@pytest.fixture(scope="session")
def awkward(spark, awkward_rows):
    return documents(spark, awkward_rows)


@pytest.fixture(scope="session")
def no_documents(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def sample_rows(sample_dir):
    return read_rows(sample_dir, "documents")


@pytest.fixture(scope="session")
def sample_quality(sample_dir):
    return {row["doc_id"]: row["quality"] for row in read_rows(sample_dir, "labels")}


@pytest.fixture(scope="session")
def tokenizer_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
