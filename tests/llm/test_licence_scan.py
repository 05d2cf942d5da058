import random
import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_ROWS,
    ascii_lower,
    collect_by_doc_id,
    corpus,
    generate_text,
)
from tests.support import rows_of
from threadmood.llm import queries
from threadmood.llm.licence_scan import scan_licences
from threadmood.llm.licence_templates import PHRASES, TEMPLATES
from threadmood.llm.suffix_automaton import SuffixAutomaton

TOKENS = st.lists(st.integers(0, 2), min_size=1, max_size=12)


def reference_split_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def plain_mentions(text):
    words = reference_split_words(text)
    return [
        {"label": label, "start": start}
        for start in range(len(words))
        for phrase, label in PHRASES.items()
        if words[start : start + len(phrase.split())] == phrase.split()
    ]


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(TOKENS, min_size=1, max_size=4), TOKENS, st.integers(1, 3))
def test_suffix_automaton_finds_all_maximal_matches(templates, text, min_length):
    expected = []
    for template_id, template in enumerate(templates):
        for start in range(len(text)):
            for offset in range(len(template)):
                token_matches = [
                    a == b for a, b in zip(text[start:], template[offset:])
                ] + [False]
                extends_left = (
                    start and offset and text[start - 1] == template[offset - 1]
                )
                if token_matches.index(False) >= min_length and not extends_left:
                    expected.append(
                        (template_id, start, offset, token_matches.index(False))
                    )
    assert (
        sorted(SuffixAutomaton(templates).maximal_matches(text, min_length)) == expected
    )


def test_mentions_match_brute_force_search(spark):
    fragments = "under the|MIT|mit license|Apache License,|version 2|version 20|CC|BY-NC|by|nc|é|\u212a"
    rng = random.Random(0)
    texts = [
        rng.choice(" _\n").join(rng.choices(fragments.split("|"), k=25))
        for _ in range(400)
    ]
    rows = collect_by_doc_id(
        scan_licences(corpus(spark, texts + ["cc by", "nc"], partitions=1))
    )
    assert [rows[n]["mentions"] for n in range(402)] == [
        *map(plain_mentions, texts),
        [],
        [],
    ]


def test_detects_edited_notices_and_distinguishes_similar_licences(spark):
    mit = TEMPLATES["mit"][-1]
    # Deliberately alter the notice with comment markers, an insertion and a word substitution.
    altered = mit.replace("\n", "\n# ").replace(
        "any person", "any living or legal person"
    )
    texts = [
        f"{generate_text(0, 50)} {altered.replace('merge', 'blend')} {generate_text(1, 50)}",
        TEMPLATES["bsd-2-clause"][-1],
        TEMPLATES["bsd-3-clause"][-1],
        f"{TEMPLATES['gpl-2'][-1]} {TEMPLATES['lgpl-3'][-1]}",
        mit[:150],
        " ".join(reversed(mit.split(","))),
        "GNU General Public License, version 7",
    ]
    rows = collect_by_doc_id(scan_licences(corpus(spark, texts)))
    labels = [
        [notice["label"] for notice in rows[n]["notices"]] for n in range(len(texts))
    ]
    assert labels == [
        ["mit"],
        ["bsd-2-clause"],
        ["bsd-3-clause"],
        ["gpl-2", "lgpl-3"],
        [],
        [],
        [],
    ]
    n_words = len(reference_split_words(mit))
    span = {
        "label": "mit",
        "start": 50,
        "end": 53 + n_words,
        "coverage": (n_words - 1) / n_words,
    }
    assert rows[0]["notices"] == [span]


def test_scan_handles_edge_cases_and_long_texts(spark, odd_docs, no_docs):
    actual = rows_of(
        scan_licences(odd_docs).selectExpr("doc_id", "n_words", "size(notices)")
    )
    assert Counter(actual) == Counter(
        (row[0], len(reference_split_words(row[1])), 0) for row in EDGE_CASE_ROWS
    )
    (row,) = collect_by_doc_id(
        scan_licences(corpus(spark, ["the " * 300_000 + "CC BY-NC"]))
    ).values()
    assert row["mentions"] == [{"label": "cc-by-nc", "start": 300_000}]
    assert scan_licences(no_docs).collect() == []


def test_sample_corpus_mentions_match_brute_force_search(
    spark, sample_data, sample_docs
):
    rows = collect_by_doc_id(queries.licence_labels(spark, sample_data))
    for doc in sample_docs:
        row, mentions = rows[doc["doc_id"]], plain_mentions(doc["text"])
        starts = [m["start"] for m in mentions]
        labels = {m["label"] for m in mentions}
        expected_stats = (
            len(starts),
            min(starts, default=None),
            max(starts, default=None),
        )
        assert (row["n_base"], row["first_word"], row["last_word"]) == expected_stats
        assert row["base_labels"] == ",".join(sorted(labels))
        assert labels <= set(row["labels"].split(",")) and (row["score"] > 0) == bool(
            row["labels"]
        )
    assert any("gpl-3" in row["labels"] for row in rows.values())
