from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import corpus, generate_text, split_words
from tests.support import rows_of
from threadmood.workspace import materialise


def write_corpus(data_dir, docs, labels):
    docs.write.parquet(f"{data_dir}/documents.parquet")
    labels = docs.sparkSession.createDataFrame(labels, "doc_id long, quality int")
    labels.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    high_quality = [
        (n, generate_text(n, 100 + n), "en", "abc"[n % 3]) for n in range(90)
    ]
    # Simulate low-quality documents by deliberately corrupting normal text.
    low_quality = [
        (n, "### ".join(split_words(generate_text(n, n))), "en", "a")
        for n in range(100, 140)
    ]
    duplicates = [
        (200, high_quality[0][1], "en", "b"),
        (201, high_quality[1][1] + " ta", "en", "b"),
    ]
    docs = corpus(spark, high_quality + low_quality + duplicates)
    data_dir = write_corpus(tmp_path, docs, [(n, int(n < 100)) for n in range(10, 130)])

    input_rows = set(rows_of(docs))
    stage_id_counts = []
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        assert set(rows_of(docs)) <= input_rows
        docs = materialise(stage(spark, docs, data_dir), name)
        stage_id_counts.append(Counter(n for (n,) in rows_of(docs.select("doc_id"))))

    filtered, exact_deduped, near_deduped, mixed, packed = stage_id_counts
    assert filtered == Counter([*range(90), 200, 201])
    assert exact_deduped == Counter([*range(90), 201])
    assert near_deduped == Counter(range(90))
    assert set(mixed) < set(near_deduped) and set(mixed.values()) == {1, 2}
    assert sum((100 + n) * k for n, k in mixed.items()) == pytest.approx(
        1.5 * 13_005, rel=0.05
    )
    assert packed == mixed


def test_pipeline_handles_edge_case_rows(spark, odd_docs, tmp_path):
    packed_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, odd_docs, [(None, 1), (1, None)])
    )
    ids = {n for (n,) in rows_of(packed_df.select("doc_id"))}
    assert ids == {1, 6, 7, 8, 9, 10, None, -(2**63)}


def test_empty_corpus_returns_no_sequences(spark, no_docs, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, no_docs, [])).collect() == []
    )
