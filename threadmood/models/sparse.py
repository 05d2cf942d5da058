"""N-grams and sparse feature vectors for an Arrow batch of texts."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class SparseRows(NamedTuple):
    """A sparse document-term matrix in coordinate (COO) format, sorted by row and then by term."""

    n_rows: int
    n_terms: int
    rows: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    @classmethod
    def from_vectors(cls, vectors: pa.StructArray) -> "SparseRows":
        """Build a matrix from the output of :meth:`to_vectors`. Requires at least one vector."""
        _, sizes, terms, weights = vectors.flatten()
        coo_arrays = pc.list_parent_indices(terms), terms.flatten(), weights.flatten()
        return cls(
            len(vectors), sizes[0].as_py(), *(array.to_numpy() for array in coo_arrays)
        )

    def to_vectors(self) -> pa.StructArray:
        """Convert the rows to Spark ML's sparse vector layout."""
        offsets = np.searchsorted(self.rows, np.arange(self.n_rows + 1))
        fields = {
            "type": np.zeros(self.n_rows, np.int8),
            "size": np.full(self.n_rows, self.n_terms, np.int32),
            "indices": pa.ListArray.from_arrays(offsets, self.terms.astype(np.int32)),
            "values": pa.ListArray.from_arrays(offsets, self.weights),
        }
        return pa.StructArray.from_arrays(fields.values(), names=fields)


def ngrams(
    words: pa.Array, min_n: int, max_n: int
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield the row indices and n-grams of word lists, for each n from ``min_n`` to ``max_n``."""
    tokens = words.flatten().cast(pa.string())
    rows = pc.list_parent_indices(words).to_numpy()
    for n in range(min_n, max_n + 1):
        n_starts = max(len(tokens) - n + 1, 0)
        joined = pc.binary_join_element_wise(
            *(tokens[i : i + n_starts] for i in range(n)), " "
        )
        is_same_row = rows[:n_starts] == rows[n - 1 :]
        yield rows[:n_starts][is_same_row], joined.filter(is_same_row)
