"""Fixtures for the corpus tests."""

import pyarrow.parquet as pq
import pytest
from tests.support.checks import settings


@pytest.fixture(scope="session")
def sample_texts(sample):
    table = pq.read_table(f"{sample.folder}/documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"]))


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    """Reduce shuffle partitions, since each runs a Python task and the test corpora are tiny."""
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        yield
