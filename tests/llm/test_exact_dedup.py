from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import length

from tests.llm.support import EDGE_CASE_ROWS, corpus
from tests.support import rows_of
from threadmood.llm import queries
from threadmood.llm.exact_dedup import content_hash, drop_duplicates, mark_duplicates

DEDUP_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def reference_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(doc_id)
    sorted_groups = [
        sorted(ids, key=lambda n: (n is None, n or 0)) for ids in groups.values()
    ]
    return Counter(
        (n, ids[0], len(ids), i == 0)
        for ids in sorted_groups
        for i, n in enumerate(ids)
    )


@pytest.mark.parametrize("digest", [content_hash, lambda content: length(content) % 2])
def test_mark_duplicates_handles_skew_and_hash_collisions(spark, digest):
    texts = (
        ["hot!"] * 1500
        + ["warm"] * 3
        + ["odd", "odd", "one"]
        + [f"{n:06}" for n in range(50)]
    )
    rows = list(enumerate(reversed(texts)))
    marked_df = mark_duplicates(corpus(spark, rows), digest=digest)
    assert Counter(rows_of(marked_df.select(DEDUP_COLUMNS))) == reference_dedup(rows)


def test_mark_duplicates_handles_edge_case_rows(odd_docs):
    marked_df = mark_duplicates(odd_docs)
    assert Counter(rows_of(marked_df.select(DEDUP_COLUMNS))) == reference_dedup(
        EDGE_CASE_ROWS
    )
    assert sorted(marked_df.columns) == sorted(odd_docs.columns)


def test_drop_duplicates_keeps_one_unchanged_row_per_text(odd_docs):
    deduped_rows = rows_of(drop_duplicates(odd_docs))
    assert set(deduped_rows) <= set(rows_of(odd_docs))
    assert sorted(row[1] or "" for row in deduped_rows) == sorted(
        {row[1] or "" for row in EDGE_CASE_ROWS}
    )


def test_whitespace_insensitive_dedup_keeps_longest_text(spark):
    docs = corpus(spark, ["ab", "a \x0bb", "a\t\nb", "a\xa0b", None, " "])
    marked_df = mark_duplicates(
        docs, queries.text_without_whitespace(), queries.longest_first()
    )
    assert dict(rows_of(marked_df.select("doc_id", "keep_id"))) == {
        0: 1,
        1: 1,
        2: 1,
        3: 3,
        4: 5,
        5: 5,
    }


def test_empty_input_returns_no_rows(no_docs):
    assert mark_duplicates(no_docs).collect() == []


@pytest.mark.parametrize("query", [queries.exact_duplicates, queries.document_shards])
def test_plan_has_no_python_rdd_or_cartesian_operators(spark, tiny_data, query, capsys):
    query(spark, tiny_data).explain()
    plan = capsys.readouterr().out
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "RDD", "Cartesian")
    )
