"""Secret detection using regex patterns and a model that flags random-looking tokens.

Two character-level Markov models, one for random strings and one for identifiers, are trained on
labelled tokens. Each token is scored by its log-likelihood ratio under the two models.
"""

import random
import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    regexp_extract_all,
    xxhash64,
)

from threadmood.llm.batches import Columns, map_texts
from threadmood.llm.inputs import doc_id
from threadmood.llm.joins import bounded_sample
from threadmood.llm.words import to_raw_bytes

SECRET_KINDS = ("assign", "access", "hex", "random")
MIN_ASSIGNED_CHARS = 12

_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_CANDIDATE_PATTERN = re.compile(r"[A-Za-z0-9+/_-]{16,}")
# These patterns can only match inside candidate tokens, so the rest of the text is skipped.
_KEY_PATTERNS = {
    "access": re.compile(r"AKIA[A-Z0-9]{14,}"),
    "hex": re.compile(r"[0-9a-f]{16,}"),
}

_ALPHANUMERIC = string.ascii_letters + string.digits
_ALPHABET = _ALPHANUMERIC + "+/_-"
# Symbol 0 represents both start-of-token padding and any character outside the alphabet.
_BYTE_TO_SYMBOL = np.array([_ALPHABET.find(chr(byte)) + 1 for byte in range(256)])
_N_SYMBOLS = len(_ALPHABET) + 1

# Alphabets commonly used to encode keys.
_KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.ascii_lowercase + string.digits,
    _ALPHANUMERIC,
    _ALPHANUMERIC + "+/",
    _ALPHANUMERIC + "_-",
)

# Common words in source code, paths and configuration.
_CODE_WORDS = """
    abstract access account add api app array async auth backup base buffer build byte cache check
    class client close config connection context controller copy count create data date debug
    default delete docs download error event exception export factory file find format function get
    group handler hash header html http id image import index info init input item java job json
    key length lib list load local lock log main manager map max message method min model module
    name network node number object open option output package page parse path pool project proxy
    public python query queue read request response result row run schema server service session
    set size source sql src start state status stream string sync system table task test text
    thread time type update url user utf8 util v1 v2 value version view window worker write xml zone
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """Secret-to-identifier log-probability ratios for a symbol given the previous ``order``."""

    log_ratios: np.ndarray
    order: int

    @classmethod
    def fit(
        cls,
        samples_df: DataFrame,
        order: int = 2,
        smoothing: float = 20,
        max_samples: int = 200_000,
    ) -> "RandomnessModel":
        """Train on at most ``max_samples`` rows of ``token`` and ``is_secret``, sampled by hash.

        Rows with nulls are dropped. A class with no samples gets a uniform character distribution.
        """
        valid_df = samples_df.select("token", col("is_secret").cast("boolean")).dropna()
        sample = (
            valid_df.orderBy(xxhash64("token"), "is_secret")
            .limit(max_samples)
            .toArrow()
        )
        tokens = sample["token"].combine_chunks()
        is_secret = sample["is_secret"].to_numpy()
        secret_log_probs, identifier_log_probs = (
            _fit_markov_model(tokens.filter(class_mask), order, smoothing)
            for class_mask in (is_secret, ~is_secret)
        )
        return cls((secret_log_probs - identifier_log_probs).astype(np.float32), order)

    def evidence(self, tokens: Sequence[str]) -> np.ndarray:
        """Return each token's log-likelihood ratio. Positive values indicate a random string."""
        ngrams, token_indices = _encode_char_ngrams(
            pa.array(tokens, pa.large_string()), self.order
        )
        return np.bincount(token_indices, self.log_ratios[ngrams], len(tokens))


def _encode_char_ngrams(tokens: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ID and token index of the ``order + 1``-gram ending at each character."""
    data, offsets = to_raw_bytes(tokens)
    symbols = _BYTE_TO_SYMBOL[data]
    token_indices = np.repeat(np.arange(len(tokens)), np.diff(offsets))
    positions = np.arange(len(data)) - offsets[token_indices]
    lagged_symbols = (
        np.roll(symbols, lag) * (positions >= lag) for lag in range(order + 1)
    )
    return (
        sum(symbol * _N_SYMBOLS**lag for lag, symbol in enumerate(lagged_symbols)),
        token_indices,
    )


def _fit_markov_model(tokens: pa.Array, order: int, smoothing: float) -> np.ndarray:
    """Return Markov model log probabilities, smoothing each order towards the next lower one."""
    ngrams = _encode_char_ngrams(tokens, order)[0]
    probabilities = np.full(_N_SYMBOLS, 1 / _N_SYMBOLS)
    for width in range(1, order + 2):
        counts = np.bincount(ngrams % _N_SYMBOLS**width, minlength=_N_SYMBOLS**width)
        counts = counts.reshape((_N_SYMBOLS,) * width) + smoothing * probabilities
        probabilities = counts / counts.sum(axis=-1, keepdims=True)
    return np.log(probabilities).ravel()


def generate_labelled_tokens(
    docs: DataFrame, n_per_class: int = 30_000, max_docs: int = 2_000, seed: int = 0
) -> DataFrame:
    """Generate random keys and synthetic identifiers for training when no labelled data exists.

    Identifiers use corpus words from at most ``max_docs`` documents, sampled by ID hash.
    """
    sampled_ids_df = bounded_sample(docs.select("doc_id").dropna(), "doc_id", max_docs)
    word_pattern = lit(r"(?<![\w+/])(?:[A-Z]?[a-z]{2,30}|[A-Z]{2,30})(?![\w+/])")
    words_df = (
        docs.join(broadcast(sampled_ids_df), "doc_id", "left_semi")
        .select(explode(regexp_extract_all("text", word_pattern, 0)).alias("word"))
        .distinct()
        .orderBy(xxhash64("word"))
        .limit(n_per_class)
    )
    corpus_words = [
        word.lower() for word in words_df.toArrow()["word"].to_pylist()
    ] or _CODE_WORDS
    rng = random.Random(seed)
    keys = [
        "".join(rng.choices(rng.choice(_KEY_ALPHABETS), k=rng.randint(16, 48)))
        for _ in range(n_per_class)
    ]
    identifiers = [
        _random_identifier(rng, rng.choice([corpus_words, _CODE_WORDS]))
        for _ in range(n_per_class)
    ]
    labels = [True] * n_per_class + [False] * n_per_class
    return docs.sparkSession.createDataFrame(
        pa.table({"token": keys + identifiers, "is_secret": labels})
    )


def _random_identifier(rng: random.Random, words: Sequence[str]) -> str:
    """Generate a code identifier, path, date, serial number or repeated-character placeholder."""
    if rng.random() < 0.05:
        return rng.choice(_ALPHABET) * rng.randint(8, 24)
    numeric_prob = rng.choice([0, 0, 0, 0.3, 1])

    def generate_part() -> str:
        if rng.random() < numeric_prob:
            return str(rng.randrange(10 ** rng.randint(1, 6)))
        # Include abbreviations so that an unfamiliar letter sequence alone is not scored as a key.
        if rng.random() < 0.3:
            return "".join(
                map(rng.choice, rng.choices(_CODE_WORDS, k=rng.randint(2, 7)))
            )
        return rng.choice(words)

    apply_case = rng.choice(
        [str.lower, str.lower, str.capitalize, str.capitalize, str.upper]
    )
    parts = (apply_case(generate_part()) for _ in range(rng.randint(2, 4)))
    return rng.choice(["", "", "_", "_", "-", "/"]).join(parts)


def scan_secrets(
    docs: DataFrame, model: RandomnessModel, min_log_ratio: float = 12.0
) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans``, sorted by start, then ``SECRET_KINDS``.

    Each span has a ``kind``, a ``start`` and an exclusive ``end``, with offsets in code points. The
    kinds are a credential name and value (``assign``), a cloud access key (``access``), a long
    ``hex`` string, and any other token of 16 or more characters that scores at least
    ``min_log_ratio`` (``random``). Null and empty texts have no spans. Duplicate rows are
    preserved, other columns are ignored, and empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def scan_batch(batch: pa.RecordBatch) -> Columns:
        texts = batch["text"].to_pylist()
        candidates = [list(_CANDIDATE_PATTERN.finditer(text)) for text in texts]
        tokens = [match[0] for doc_candidates in candidates for match in doc_candidates]
        is_random = iter(broadcast_model.value.evidence(tokens) >= min_log_ratio)
        spans = []
        for text, doc_candidates in zip(texts, candidates):
            doc_spans = list(_find_pattern_spans(text, doc_candidates))
            doc_spans += _find_uncovered_spans(
                [match.span() for match in doc_candidates if next(is_random)], doc_spans
            )
            spans.append(
                sorted(
                    doc_spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0]))
                )
            )
        return {"doc_id": batch["doc_id"], "spans": spans}

    schema = (
        "doc_id bigint, spans array<struct<kind: string, start: bigint, end: bigint>>"
    )
    return map_texts(docs.select(doc_id(), "text"), scan_batch, schema)


def _find_pattern_spans(
    text: str, candidates: Sequence[re.Match]
) -> Iterator[tuple[str, int, int]]:
    if ":" in text or "=" in text:
        for match in _ASSIGNMENT_PATTERN.finditer(text):
            if len(match[2]) >= MIN_ASSIGNED_CHARS:
                yield "assign", *match.span()
    for candidate in candidates:
        for kind, pattern in _KEY_PATTERNS.items():
            for match in pattern.finditer(text, *candidate.span()):
                yield kind, *match.span()


def _find_uncovered_spans(
    token_spans: Sequence[tuple[int, int]],
    pattern_spans: Sequence[tuple[str, int, int]],
) -> list[tuple[str, int, int]]:
    if not token_spans:
        return []
    covered = np.zeros(token_spans[-1][1], bool)
    for _, start, end in pattern_spans:
        covered[start:end] = True
    return [
        ("random", start, end)
        for start, end in token_spans
        if not covered[start:end].all()
    ]
