"""Vectorised word splitting and hashing for batches of texts."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def byte_mask(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the bytes in ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))


NON_WHITESPACE_MASK = ~byte_mask(b" \t\n\v\f\r")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_raw_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string array, which must have no nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_raw_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from concatenated bytes and offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass
class Words:
    """Dictionary-encoded words of a batch. Text ``i`` is ``codes[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, word_byte_mask: np.ndarray = NON_WHITESPACE_MASK
    ) -> "Words":
        """Split texts into maximal runs of the bytes allowed by ``word_byte_mask``."""
        data, offsets = to_raw_bytes(texts)
        in_word = word_byte_mask.take(data)
        continues_word = np.concatenate([[False], in_word[1:] & in_word[:-1], [False]])[
            : len(data) + 1
        ]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:])
        words = from_raw_bytes(
            data[in_word], lengths_to_offsets(ends + 1 - starts)
        ).dictionary_encode()
        return cls(
            words.dictionary, words.indices.to_numpy(), np.searchsorted(starts, offsets)
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word, stable across batches."""
        vocab_hashes = map(
            xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(vocab_hashes, np.uint64, len(self.vocabulary))[self.codes]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return hashes of the ``width``-grams starting at each word, and a mask of complete ones.

        Near the end of a text, the hash covers only the remaining words.
        """
        remaining = self.offsets[1:][self.owners] - np.arange(len(self.codes))
        padded = np.concatenate([self.hashes, np.zeros(width, np.uint64)])
        hashes = np.zeros(len(remaining), np.uint64)
        for i in range(width):
            hashes = hashes * _HASH_MULTIPLIER + padded[i : i + len(remaining)] * (
                remaining > i
            )
        return mix64(hashes), remaining >= width
