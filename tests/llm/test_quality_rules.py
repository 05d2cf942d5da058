import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    corpus,
    generate_text,
    split_words,
)
from tests.support import rows_of
from threadmood.llm import queries, robust_distance
from threadmood.llm.quality_rules import evaluate_quality, text_statistics
from threadmood.llm.robust_distance import chi_square_cutoff, fit_strata

BASE_STAT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def reference_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_reference():
    rng = random.Random(0)
    fragments = ["a ", "b ", "a\n", "\n", "\r\n", "é😀", "\x0b", "\xa0", "#|"]
    texts = [
        "".join(rng.choices(fragments[: rng.randint(2, 9)], k=n % 60))
        for n in range(600)
    ]
    actual = text_statistics(pa.array(texts))
    assert list(zip(*(actual[name] for name in BASE_STAT_COLUMNS))) == [
        reference_statistics(t) for t in texts
    ]


def test_chi_square_cutoff_approximates_tabulated_values():
    assert chi_square_cutoff(0.025, 7) == pytest.approx(16.013, rel=0.005)
    assert chi_square_cutoff(0.5, 3) == pytest.approx(2.366, rel=0.01)


@pytest.mark.parametrize("max_broadcast", [0, 100])
def test_estimate_is_robust_to_one_third_outliers(spark, monkeypatch, max_broadcast):
    monkeypatch.setattr(robust_distance, "MAX_BROADCAST_STRATA", max_broadcast)
    monkeypatch.setattr(robust_distance, "START_ROWS", 150)
    rng = np.random.default_rng(0)
    covariance = np.array([[1, 0.9], [0.9, 1]])
    inliers = rng.multivariate_normal([5, 5], covariance, 20_000)
    # The outliers are multivariate: each coordinate on its own is within the normal range.
    vectors = np.vstack([inliers, rng.normal([7, 3], 0.4, (10_000, 2)), [[0, 0]] * 3])
    data = {
        "stratum": [1] * 30_000 + [2] * 3,
        "row_no": range(30_003),
        "vector": vectors.tolist(),
    }
    df = spark.createDataFrame(pa.table(data))
    strata = fit_strata(df, n_dims=2, min_rows=30, min_spread=0.01)
    large_stratum, small_stratum = strata.table.orderBy("stratum").collect()
    whitener = np.reshape(large_stratum.whitener, (2, 2))
    np.testing.assert_allclose(large_stratum.centre, [5, 5], atol=0.03)
    np.testing.assert_allclose(
        np.linalg.inv(whitener.T @ whitener), covariance, atol=0.15
    )
    assert small_stratum.centre is None
    outliers_df = strata.with_distance(df).filter(
        f"distance > {chi_square_cutoff(1e-3, 2)}"
    )
    flagged_counts = Counter(
        n >= 20_000 for (n,) in rows_of(outliers_df.select("row_no"))
    )
    assert flagged_counts[True] > 9_950 and flagged_counts[False] < 40


def test_quality_is_stratified_by_language_and_source(spark):
    def make_table_text(seed):
        return " | ".join(split_words(generate_text(seed, 150)))

    rows = [(n, generate_text(n, 60 + 5 * n), "en", "web") for n in range(50)]
    rows += [(n, make_table_text(n), "en", "tables") for n in range(50, 85)]
    rows += [
        (90, make_table_text(90), "en", "web"),
        (91, generate_text(91, 200).upper(), "en", "web"),
    ]
    rows += [
        (92, make_table_text(92), "en", "tiny"),
        (93, generate_text(93, 99), "en", "tiny"),
    ]
    rows += [(94, make_table_text(94), "xx", "web"), (95, "too short", "en", "web")]
    results = collect_by_doc_id(evaluate_quality(corpus(spark, rows)))
    assert {n for n, row in results.items() if not row["kept"]} == {90, 91, 92, 95}
    assert {n for n, row in results.items() if row["distance"] is None} == {94, 95}


def test_identical_documents_pass_quality_check(spark):
    result_df = evaluate_quality(
        corpus(spark, [(1, generate_text(0, 80), None, None)] * 40)
    )
    assert rows_of(result_df.groupBy("kept").count()) == [(True, 40)]


def test_evaluate_quality_handles_edge_case_rows(odd_docs, no_docs):
    expected = Counter()
    for doc_id, text, *_ in EDGE_CASE_ROWS:
        n_words, *_, n_repeated = statistics = reference_statistics(text)
        failed = n_words < 10 or 100 * n_repeated > 20 * n_words
        expected[doc_id, *statistics, failed, not failed] += 1
    result_df = evaluate_quality(odd_docs).select(
        "doc_id", *BASE_STAT_COLUMNS, "base_failed", "kept"
    )
    assert Counter(rows_of(result_df)) == expected
    assert evaluate_quality(no_docs).collect() == []


def test_sample_corpus_results_agree_with_labels(spark, sample_data, sample_quality):
    rows = collect_by_doc_id(queries.quality_verdicts(spark, sample_data))
    labelled_rows = [
        (label, rows[n])
        for n, label in sample_quality.items()
        if not rows[n]["base_failed"]
    ]
    assert np.mean([row["kept"] for label, row in labelled_rows if label]) > 0.98
    assert np.mean([row["kept"] for label, row in labelled_rows if not label]) < 0.15
