"""Flag low-quality documents using fixed rules and stratified outlier detection."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asin,
    coalesce,
    col,
    explode,
    log,
    sqrt,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from threadmood.llm.batches import Columns, map_texts
from threadmood.llm.inputs import doc_id
from threadmood.llm.joins import with_row_numbers
from threadmood.llm.robust_distance import chi_square_cutoff, fit_strata
from threadmood.llm.words import NON_WHITESPACE_MASK, Words, byte_mask, to_raw_bytes

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

# Bytes counted by each statistic. Multi-byte UTF-8 characters are counted once, by their lead byte.
_BYTE_MASKS_BY_STATISTIC = {
    "word_chars": NON_WHITESPACE_MASK & ~byte_mask(bytes(range(0x80, 0xC0))),
    "n_symbols": byte_mask(b"#*$%&|<>"),
    "n_capitals": byte_mask(string.ascii_uppercase.encode()),
    "n_digits": byte_mask(string.digits.encode()),
    "n_marks": byte_mask(string.punctuation.encode()),
}
STATISTICS = (
    "n_words",
    *_BYTE_MASKS_BY_STATISTIC,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

# (numerator, denominator, smoothing, minimum standard deviation). Smoothing is added to the
# denominator to stabilise very short texts. The minimum standard deviation is larger for features
# that tend to be either zero or large in ordinary texts.
_RATIO_FEATURES = (
    ("n_symbols", "word_chars", 100, 0.04),
    ("n_capitals", "word_chars", 100, 0.04),
    ("n_marks", "word_chars", 100, 0.04),
    ("n_digits", "word_chars", 100, 0.1),
    ("n_dup_lines", "n_lines", 10, 0.1),
    ("n_repeat_words", "n_words", 20, 0.1),
)
_WORD_LENGTH_SPREAD = 0.06


def evaluate_quality(
    docs: DataFrame, tail_probability: float = 1e-6, min_stratum_size: int = 30
) -> DataFrame:
    """Return each row's ``doc_id``, ``STATISTICS``, ``base_failed``, ``distance`` and ``kept``.

    A text fails the base rules if it has fewer than 10 words, or if over 20% of its words are in
    repeated 5-grams. Other texts get a squared Mahalanobis ``distance`` from the robust estimate
    for their ``lang`` and ``source``, and are kept unless it exceeds the chi-square cutoff for
    ``tail_probability``. A source with fewer than ``min_stratum_size`` such texts falls back to the
    whole language; if that is also too small, the distance is null and the text is kept.

    Null and empty texts have no words and fail. A null language or source forms its own group.
    Duplicate rows are counted and returned separately, other columns are ignored, and empty input
    returns no rows.
    """

    def compute_statistics(batch: pa.RecordBatch) -> Columns:
        keys = {name: batch[name] for name in ("doc_id", "source_key", "lang_key")}
        return keys | text_statistics(batch["text"])

    keyed_docs = docs.select(doc_id(), _key("lang", "source"), _key("lang"), "text")
    column_names = ("doc_id", "source_key", "lang_key", *STATISTICS)
    doc_stats = map_texts(
        keyed_docs,
        compute_statistics,
        ", ".join(f"{name} bigint" for name in column_names),
    )
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    doc_features = doc_stats.withColumns(
        {"base_failed": base_failed, "vector": when(~base_failed, _feature_vector())}
    )
    df = with_row_numbers(doc_features, "text-statistics")

    stratum = explode(array("source_key", "lang_key")).alias("stratum")
    stratum_vectors = df.select(stratum, "row_no", "vector")
    strata = fit_strata(
        stratum_vectors, len(_RATIO_FEATURES) + 1, min_stratum_size, min_spread=1.0
    )
    for level in ("source", "lang"):
        scored = strata.with_distance(df.withColumn("stratum", col(f"{level}_key")))
        df = scored.select(*df.columns, col("distance").alias(f"{level}_distance"))
    distance = coalesce("source_distance", "lang_distance")
    is_inlier = zeroifnull(distance) <= chi_square_cutoff(
        tail_probability, strata.n_dims
    )
    is_kept = ~col("base_failed") & is_inlier
    return df.select(
        "doc_id",
        *STATISTICS,
        "base_failed",
        distance.alias("distance"),
        is_kept.alias("kept"),
    )


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``STATISTICS`` for each text. Blank lines are excluded from line counts."""
    data, offsets = to_raw_bytes(texts)
    statistics = {
        name: np.diff(np.searchsorted(np.flatnonzero(mask.take(data)), offsets))
        for name, mask in _BYTE_MASKS_BY_STATISTIC.items()
    }
    words = Words.split(texts)
    encoded = texts.cast(pa.large_binary()).to_pylist()
    lines_by_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in encoded
    ]
    return statistics | {
        "n_words": words.counts,
        "n_lines": np.array([len(lines) for lines in lines_by_text]),
        "n_dup_lines": np.array(
            [len(lines) - len(set(lines)) for lines in lines_by_text]
        ),
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_repeated_words(words: Words) -> np.ndarray:
    hashes, is_full_window = words.windows(REPEAT_WINDOW)
    starts = np.flatnonzero(is_full_window)
    per_text_hashes = hashes[starts] + words.owners[starts].astype(np.uint64)
    _, window_ids, window_counts = np.unique(
        per_text_hashes, return_inverse=True, return_counts=True
    )
    repeat_starts = starts[window_counts[window_ids] > 1]
    is_covered = np.zeros(len(hashes), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[repeat_starts + offset] = True
    return np.bincount(words.owners[is_covered], minlength=len(words.counts))


def _key(*columns: str) -> Column:
    values = array(*(col(name).cast("string") for name in columns))
    return xxhash64(to_json(values)).alias(f"{columns[-1]}_key")


def _feature_vector() -> Column:
    """Build a vector of log mean word length and arcsine-square-root transformed ratios.

    Each feature is divided by its minimum standard deviation.
    """
    ratios = (
        asin(sqrt(col(numerator) / (col(denominator) + smoothing))) / min_std
        for numerator, denominator, smoothing, min_std in _RATIO_FEATURES
    )
    mean_word_length = (col("word_chars") + 100) / (col("n_words") + 20)
    return array(log(mean_word_length) / _WORD_LENGTH_SPREAD, *ratios)
