import random
from collections import Counter

import pytest

from tests.llm.support import EDGE_CASE_ROWS, collect_by_doc_id, corpus, generate_text
from tests.support import rows_of
from threadmood.llm import queries
from threadmood.llm.inputs import load_tokenizer, tokenizer_path
from threadmood.llm.token_counts import count_tokens

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"


def reference_token_count(name, text):
    options = {} if name == SENTENCEPIECE_MODEL else {"add_special_tokens": False}
    return len(load_tokenizer(tokenizer_path(name)).encode(text or "", **options))


@pytest.mark.parametrize(
    "name", [SENTENCEPIECE_MODEL, "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_chunked_token_count_matches_full_text_count(spark, name):
    rng = random.Random(0)
    fragments = [
        "a",
        "aa",
        " ",
        "  ",
        "\n",
        "'s",
        "é",
        "e\u0301",
        "漢",
        "🧿",
        "▁",
        "12",
        "<|endoftext|>",
    ]
    texts = [
        "".join(rng.choices(rng.sample(fragments, 1 + n % 6), k=1500))
        for n in range(90)
    ]
    text_with_separator = generate_text(1, 99) + "=" * 700 + generate_text(2, 999)
    texts += [
        generate_text(0, 3000),
        "b" + " " * 3000 + "c",
        "ab" * 2000,
        text_with_separator,
    ]
    rows = collect_by_doc_id(
        count_tokens(corpus(spark, texts), tokenizer_path(name), 301, 170)
    )
    assert [rows[n]["n_tokens"] for n in range(len(texts))] == [
        reference_token_count(name, t) for t in texts
    ]
    assert rows[90]["n_chunks"] > 40 and rows[90]["overlap"] == 170
    assert rows[93]["n_chunks"] > 1 and rows[93]["overlap"] > 170


def test_count_tokens_handles_edge_case_rows(odd_docs, no_docs):
    counts_df = count_tokens(odd_docs, tokenizer_path(SENTENCEPIECE_MODEL)).select(
        "doc_id", "n_bytes", "n_tokens"
    )
    expected = [
        (n, len((t or "").encode()), reference_token_count(SENTENCEPIECE_MODEL, t))
        for n, t, *_ in EDGE_CASE_ROWS
    ]
    assert Counter(rows_of(counts_df)) == Counter(expected)
    assert count_tokens(no_docs, tokenizer_path(SENTENCEPIECE_MODEL)).collect() == []


def test_sample_corpus_counts_match_reference_tokenizer(
    spark, sample_data, sample_docs
):
    rows = collect_by_doc_id(queries.token_counts(spark, sample_data))
    expected_counts = {
        doc["doc_id"]: reference_token_count(SENTENCEPIECE_MODEL, doc["text"])
        for doc in sample_docs
    }
    actual = {n: (row["n_tokens"], row["over_limit"]) for n, row in rows.items()}
    assert actual == {n: (count, count > 4096) for n, count in expected_counts.items()}
