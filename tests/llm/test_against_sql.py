import duckdb
import pytest

from tests.support import assert_same_rows, rows_of
from threadmood.llm import queries, queries_sql


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_duplicates, queries_sql.EXACT_DUPLICATES),
        (queries.near_duplicates, queries_sql.NEAR_DUPLICATES),
    ],
    ids=["exact_duplicates", "near_duplicates"],
)
def test_query_matches_reference_sql(spark, sample_data, query, statement):
    result_df = query(spark, sample_data)
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_data}/documents.parquet'"
        )
        expected = connection.sql(statement)
        assert result_df.columns == expected.columns
        assert_same_rows(rows_of(result_df), expected.fetchall())
