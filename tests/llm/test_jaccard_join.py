import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    ascii_lower,
    corpus,
    generate_text,
    split_words,
)
from tests.support import rows_of
from threadmood.llm import jaccard_join, rtree
from threadmood.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)


def reference_shingle_sets(rows, width):
    doc_words = [split_words(ascii_lower(row[1])) for row in rows]
    start_ranges = [
        range(max(len(words) - width + 1, bool(words))) for words in doc_words
    ]
    return [
        {tuple(words[i : i + width]) for i in starts}
        for words, starts in zip(doc_words, start_ranges)
    ]


def brute_force_groups(rows, width, threshold):
    sets = reference_shingle_sets(rows, width)
    groups = [{i} for i in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and len(sets[i] & sets[j]) >= Fraction(str(threshold)) * len(
            sets[i] | sets[j]
        ):
            merged = groups[i] | groups[j]
            groups = [
                merged if k in merged else group for k, group in enumerate(groups)
            ]
    member_ids = [
        [rows[k][0] for k in group if rows[k][0] is not None] for group in groups
    ]
    return Counter(
        (row[0], len(shingles), min(ids, default=None))
        for row, shingles, ids in zip(rows, sets, member_ids)
    )


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(6)}"
    return words


def make_near_duplicate_texts():
    """Generate cumulative edits, near-threshold variants, growing prefixes and shared passages."""
    rng, texts = random.Random(1), []
    edited, base, prefix_source = (
        split_words(generate_text(seed, 150)) for seed in range(3)
    )
    passages = [split_words(generate_text(seed, 25)) for seed in range(10, 16)]
    for n in range(60):
        edited = apply_random_edits(rng, edited, rng.choice([1, 2, 3, 4]))
        mixed_passages = [
            word
            for passage in rng.sample(passages, rng.randint(1, 5))
            for word in passage
        ]
        texts += [
            edited,
            apply_random_edits(rng, base, rng.randint(1, 5)),
            prefix_source[: 1 + 2 * n],
            mixed_passages,
        ]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize(
    ("width", "threshold", "sets_per_cell"), [(3, 0.9, 256), (3, 0.9, 5), (5, 0.8, 9)]
)
def test_groups_match_brute_force(spark, width, threshold, sets_per_cell):
    rows = list(enumerate(make_near_duplicate_texts()))
    groups_df = find_near_duplicate_groups(
        corpus(spark, rows), width, threshold, sets_per_cell
    )
    assert Counter(rows_of(groups_df)) == brute_force_groups(rows, width, threshold)


def test_representative_pairs_match_brute_force(spark):
    rows = list(enumerate(make_near_duplicate_texts()))
    sets = reference_shingle_sets(rows, 3)
    pairs_df, membership_df = find_similar_pairs(
        corpus(spark, [*rows, (999, None)]), 3, 0.9, sets_per_cell=20
    )
    representatives = {n: sets.index(shingles) for n, shingles in enumerate(sets)}
    assert dict(rows_of(membership_df)) == representatives | {999: 999}
    all_pairs = combinations(sorted(set(representatives.values())), 2)
    scored_pairs = [
        ([i, j], len(sets[i] & sets[j]) / len(sets[i] | sets[j])) for i, j in all_pairs
    ]
    assert sorted(rows_of(pairs_df)) == [
        entry for entry in scored_pairs if entry[1] >= 0.9
    ]


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    words = [f"w{n}" for n in range(20)]
    texts = [
        " ".join(words),
        " ".join(words[:18]).upper(),
        " ".join(words[3:]),
        "é",
        "É",
    ]
    groups_df = find_near_duplicate_groups(corpus(spark, texts), width=1, threshold=0.9)
    assert sorted(rows_of(groups_df)) == [
        (0, 20, 0),
        (1, 18, 0),
        (2, 17, 2),
        (3, 1, 3),
        (4, 1, 4),
    ]


def test_large_near_duplicate_group_skips_cross_cell_comparison(spark, monkeypatch):
    monkeypatch.delattr(jaccard_join, "_meetings")
    base = generate_text(0, 80)
    texts = [f"{base} copy{n}" for n in range(1500)] + [base] * 700
    groups_df = find_near_duplicate_groups(corpus(spark, texts), 3, 0.9)
    assert rows_of(groups_df.groupBy("component_id").count()) == [(0, 2200)]


def test_templated_pages_just_below_threshold_produce_no_candidates(spark, monkeypatch):
    generate_candidates = jaccard_join._meetings
    row_counts = []

    def record_row_count(*args):
        row_counts.append((candidates_df := generate_candidates(*args)).count())
        return candidates_df

    monkeypatch.setattr(jaccard_join, "_meetings", record_row_count)
    texts = [
        f"{generate_text(0, 100)} " + " ".join(f"own{n}.{i}" for i in range(8))
        for n in range(1000)
    ]
    groups_df = find_near_duplicate_groups(
        corpus(spark, texts), 3, 0.9, sets_per_cell=20
    )
    assert groups_df.filter("doc_id != component_id").isEmpty() and row_counts == [0]


def test_edge_case_groups_match_brute_force(odd_docs):
    assert Counter(rows_of(find_near_duplicate_groups(odd_docs))) == brute_force_groups(
        EDGE_CASE_ROWS, 5, 0.8
    )


def test_drop_near_duplicates_keeps_one_unchanged_row_per_group(odd_docs):
    deduped_rows = rows_of(drop_near_duplicates(odd_docs))
    assert Counter(deduped_rows) == Counter(
        {r for r in rows_of(odd_docs) if r[0] not in (2, 2**63 - 1)}
    )


def test_empty_input_returns_no_rows(no_docs):
    assert find_near_duplicate_groups(no_docs).collect() == []


def test_rtree_search_matches_brute_force_overlap_bound():
    rng = np.random.default_rng(0)
    threshold = Fraction(4, 5)
    bases = [rng.integers(2**62, size=rng.integers(1, 300)) for _ in range(40)]
    sets = [
        np.unique(base[rng.random(len(base)) < 0.9].tolist() + [1])
        for base in bases * 5
    ]
    points = rtree.to_count_vectors(sets)
    tree = rtree.RTree(points)
    for query_set, point in zip(sets, points):
        bounds = np.minimum(points, point).sum(axis=1)
        assert (
            bounds >= [len(np.intersect1d(query_set, other)) for other in sets]
        ).all()
        expected = np.flatnonzero(
            rtree.meets_jaccard_threshold(
                bounds, len(query_set), points.sum(axis=1), threshold
            )
        )
        assert (
            sorted(tree.search(point, threshold)) == expected.tolist()
            and len(expected) <= 5
        )
