"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

import pyarrow as pa

SCHEMA = pa.schema(
    {"doc_id": pa.int64()} | dict.fromkeys(["text", "lang", "source"], pa.string())
)
SYLLABLES = ("ta", "ré", "mi", "no", "sul", "ka", "ve", "lon", "di", "ba")

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """
    row key order rank content digest count salt n_salts row_no word bits size offset place length
    score kept keep_id group_size shard slot n_words n_tokens n_shingles component_id spans vector
    stratum label copy _slice
""".split()


def generate_text(seed, n_words, vocab_size=3000):
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)

    def random_word():
        word_id = int(vocab_size ** rng.random())
        return "".join(SYLLABLES[int(digit)] for digit in str(word_id))

    words = [random_word() for _ in range(n_words)]
    for sentence_start in range(0, n_words, 11):
        words[sentence_start] = words[sentence_start].capitalize()
        words[sentence_start - 1] += "."
    return "".join(
        w + ("\n" if i % 44 == 43 else " ") for i, w in enumerate(words)
    ).strip()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def corpus(spark, rows, partitions=3):
    """Create a documents DataFrame from texts or from tuples of the leading schema columns."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    records = [
        dict(zip(SCHEMA.names, row + (None, None, "en", "web")[len(row) :]))
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA)).coalesce(
        partitions
    )


def collect_by_doc_id(df):
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}


EDGE_CASE_ROWS = [
    (1, generate_text(1, 120), "en", "web"),
    (1, generate_text(1, 120), "en", "web"),
    (2, generate_text(1, 120), None, None),
    (3, None, "en", "web"),
    (4, "", "en", None),
    (5, " \t\r\n\x0b\x0c ", None, "web"),
    (6, "one", "de", "books"),
    (7, "Ünï\xa0cödé \u2028 😀\x00 \x1c 漢字 <|endoftext|> <s>", "de", "\U0001f600"),
    (8, generate_text(8, 60_000), "en", "\uffff"),
    (9, "x" * 70_000, "en", "books"),
    (10, generate_text(10, 90), "en", "books"),
    (10, generate_text(11, 90), "en", "books"),
    (None, generate_text(12, 50), "en", "web"),
    (None, None, None, None),
    (-(2**63), generate_text(13, 40), "en", "web"),
    (2**63 - 1, generate_text(13, 40), "en", "web"),
]
