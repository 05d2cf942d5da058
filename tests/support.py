"""Test helpers: input table builders, result assertions and pure Python reference code."""

import math
import re
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from threadmood.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}

SMALL_RESULT_BYTES = 2**15


def make_timestamp(days=0, **kwargs):
    """Return a UTC timestamp at the given offset from 2024-01-01."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=days, **kwargs)


def write_tables(data_dir, **tables):
    """Write lists of row tuples as Parquet input tables. Omitted tables are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        columns = dict(column.split() for column in ddl.split(","))
        schema = pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}
        )
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), f"{data_dir}/{name}.parquet")
    return str(data_dir)


def read_table_rows(data_dir, name):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def rows_of(frame):
    return [tuple(row.values()) for row in frame.toArrow().to_pylist()]


def evaluate_expression(spark, expression, values, data_type="string"):
    """Apply a column function to each value and return the results in input order."""
    df = spark.createDataFrame(list(enumerate(values)), f"place int, value {data_type}")
    result_df = df.coalesce(1).select("place", expression(df["value"]).alias("result"))
    return [result for _, result in sorted(rows_of(result_df))]


def run_sql(data_dir, query):
    """Run a DuckDB query on the input tables and return its column names and rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        cursor = connection.execute(query)
        return [column[0] for column in cursor.description], cursor.fetchall()


def assert_same_rows(actual, expected):
    def sort_key(row):
        return [
            str(round(value, 6) + 0.0 if isinstance(value, float) else value)
            for value in row
        ]

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    for left, right in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected)


def assert_matches_sql(frame, data_dir, query):
    columns, expected = run_sql(data_dir, query)
    assert frame.columns == columns
    assert_same_rows(rows_of(frame), expected)


def reference_normalise(text, stop_words, lemmas):
    if text is None:
        return None
    clean = "".join(
        c for c in text.lower() if c.isspace() or re.fullmatch("[a-z0-9!?.,]", c)
    )
    negations = {"not", "but", "however", "no", "yet"}
    return " ".join(
        lemmas.get(t, t) for t in clean.split() if t in negations or t not in stop_words
    )


def macro_f1(pairs):
    """Compute the macro-averaged F1 score from (actual, predicted) label pairs."""
    counts = Counter(pairs)
    labels = {label for pair in counts for label in pair}
    label_counts = {
        k: sum(n * pair.count(k) for pair, n in counts.items()) for k in labels
    }
    return sum(
        2 * counts[label, label] / label_counts[label] for label in labels
    ) / len(labels)


def is_functional_dependency(pairs):
    """Return whether each key in the (key, value) pairs maps to exactly one value."""
    pairs = set(pairs)
    return len(pairs) == len({key for key, _ in pairs})


def array_bytes(value):
    """Return the total size in bytes of all arrays in nested lists and tuples."""
    if isinstance(value, list | tuple):
        return sum(map(array_bytes, value))
    return getattr(value, "nbytes", 0)
