"""Random indexing word embeddings and pooled document features.

Each word has a fixed, sparse, random *index vector*. Its embedding is the sum of its neighbours'
index vectors across the corpus. Words are hashed into a fixed-size table, so there are no
out-of-vocabulary words. A word's *shape* (the classes of its first and last two characters) is
embedded the same way, which provides a signal even for words that occur only once.
"""

import functools
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from threadmood.llm.batches import Columns, split_batches, map_batches
from threadmood.llm.inputs import text_or_empty
from threadmood.llm.words import Words, to_raw_bytes, mix64

WORD_ROWS, SHAPE_ROWS = 2**15, 2**12
DIMENSIONS, NONZEROS = 32, 4
# Mean vector, its norm and neighbour similarity for both words and shapes, plus log word count.
N_FEATURES = 2 * (DIMENSIONS + 2) + 1

_N_TABLE_ROWS = WORD_ROWS + SHAPE_ROWS
# Quantise vectors to small integers so that sums are exact regardless of order.
_QUANTISATION_SCALE = 127

_BYTE_CLASSES = np.arange(256, dtype=np.uint64)
_BYTE_CLASSES[[*string.ascii_lowercase.encode(), *range(128, 256)]] = ord("a")
_BYTE_CLASSES[list(string.ascii_uppercase.encode())] = ord("A")
_BYTE_CLASSES[list(string.digits.encode())] = ord("0")


@dataclass(frozen=True)
class WordVectors:
    """Embedding table whose rows have norm ``_QUANTISATION_SCALE``, or are zero if unused."""

    table: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> "WordVectors":
        """Fit embeddings by summing all context vectors. Each task emits at most one table."""
        schema = "row int, context array<bigint>"
        partial_sums_df = map_batches(
            docs.select(text_or_empty()), _sum_contexts, schema
        )
        sum_exprs = (F.sum(col("context")[j]) for j in range(DIMENSIONS))
        row_indices, *columns = (
            partial_sums_df.groupBy("row").agg(*sum_exprs).toArrow().columns
        )
        contexts = np.zeros((_N_TABLE_ROWS, DIMENSIONS))
        contexts[row_indices.to_numpy()] = np.column_stack(columns)
        subtables = map(_remove_common_direction, np.split(contexts, [WORD_ROWS]))
        return cls(
            np.rint(np.vstack(list(subtables)) * _QUANTISATION_SCALE).astype(np.int8)
        )

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Pool each text's embeddings into ``N_FEATURES`` features, all zero if it has no words."""
        words = Words.split(texts)
        features = []
        n_words = np.maximum(words.counts, 1)[:, None]
        for row_indices in _get_row_indices(words):
            sums = np.zeros((len(texts), DIMENSIONS + 1))
            for doc_rows, doc_sums in zip(
                np.split(row_indices, words.offsets[1:-1]), sums
            ):
                vectors = self.table.take(doc_rows, axis=0).astype(np.int16)
                doc_sums[:-1], doc_sums[-1] = (
                    vectors.sum(axis=0),
                    (vectors[1:] * vectors[:-1]).sum(),
                )
            mean, similarity = np.split(
                sums / (_QUANTISATION_SCALE * n_words), [DIMENSIONS], axis=1
            )
            features += [
                mean,
                np.linalg.norm(mean, axis=1),
                similarity / _QUANTISATION_SCALE,
            ]
        return np.column_stack([*features, np.log1p(words.counts)]).astype(np.float32)


@functools.cache
def _build_index_vectors() -> np.ndarray:
    """Return the nonzero dimensions of each row's index vector, whose values alternate +1, -1."""
    hashes = mix64(np.arange(_N_TABLE_ROWS * DIMENSIONS, dtype=np.uint64)).reshape(
        _N_TABLE_ROWS, DIMENSIONS
    )
    return np.ascontiguousarray(hashes.argsort(axis=1)[:, :NONZEROS].T, np.int8)


def _get_row_indices(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedding table row indices for each word and for its shape."""
    data, offsets = to_raw_bytes(words.vocabulary)
    first, last = offsets[:-1], offsets[1:] - 1
    byte_classes = (
        _BYTE_CLASSES[data[pos]] for pos in (first, np.maximum(last - 1, first), last)
    )
    shapes = (
        mix64(sum(byte_class << (8 * i) for i, byte_class in enumerate(byte_classes)))
        % SHAPE_ROWS
    )
    word_rows = (words.hashes % WORD_ROWS).astype(np.int64)
    return word_rows, WORD_ROWS + shapes.astype(np.int64)[words.codes]


def _sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    contexts = np.zeros(_N_TABLE_ROWS * DIMENSIONS, np.int64)
    for batch in split_batches(batches):
        words = Words.split(batch["text"])
        is_same_doc = words.owners[1:] == words.owners[:-1]
        for row_indices in _get_row_indices(words):
            left = row_indices[:-1][is_same_doc]
            right = row_indices[1:][is_same_doc]
            for row_offsets, neighbours in (
                (left * DIMENSIONS, right),
                (right * DIMENSIONS, left),
            ):
                for i, dimensions in enumerate(_build_index_vectors()):
                    np.add.at(
                        contexts, row_offsets + dimensions.take(neighbours), (-1) ** i
                    )
    contexts = contexts.reshape(_N_TABLE_ROWS, DIMENSIONS)
    row_indices = np.flatnonzero(contexts.any(axis=1))
    vectors = pa.FixedSizeListArray.from_arrays(
        contexts[row_indices].ravel(), DIMENSIONS
    )
    yield {"row": row_indices, "context": vectors}


def _remove_common_direction(contexts: np.ndarray) -> np.ndarray:
    """Project out the common component caused by frequent neighbours, then L2-normalise."""

    def normalise(vectors: np.ndarray) -> np.ndarray:
        return vectors / np.maximum(
            np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-6
        )

    common_direction = normalise(contexts.sum(axis=0))
    return normalise(contexts - np.outer(contexts @ common_direction, common_direction))
