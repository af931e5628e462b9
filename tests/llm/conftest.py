import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text) rows."""
    return lambda rows: spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
