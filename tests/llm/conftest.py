import os

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_dir(sample_dir):
    """Return the path to the 1,000-document sample, which is large enough to train and evaluate a model."""
    return os.path.join(os.path.dirname(sample_dir), "sf0.01")


@pytest.fixture(scope="session")
def sample_documents(sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    return [(row["doc_id"], row["text"]) for row in table.to_pylist()]
