"""Fixtures for building small corpora. All text in these tests is synthetic."""

import hypothesis
import pyarrow as pa
import pytest

hypothesis.settings.register_profile(
    "repeatable", deadline=None, database=None, derandomize=True
)
hypothesis.settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def documents(spark):
    """Return a factory for multi-partition document DataFrames. IDs default to 0, 1, 2, ..."""

    def make_documents(texts, ids=None):
        ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
        table = pa.table({"doc_id": ids, "text": pa.array(texts, pa.string())})
        return spark.createDataFrame(table).repartition(3)

    return make_documents
