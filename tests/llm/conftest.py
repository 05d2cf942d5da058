import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, corpus


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Edge cases: nulls, empty and long texts, ties, duplicate rows and IDs, column name conflicts."""
    return corpus(spark, EDGE_CASE_ROWS).withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS}
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return corpus(spark, [])


@pytest.fixture(scope="session")
def sample_docs(sample_data):
    return pq.read_table(f"{sample_data}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def sample_quality(sample_data):
    labels = pq.read_table(f"{sample_data}/labels.parquet").to_pylist()
    return {row["doc_id"]: row["quality"] for row in labels}
