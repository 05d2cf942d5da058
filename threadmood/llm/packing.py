"""Pack documents into fixed-length training sequences with few splits and little padding."""

import functools
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    raise_error,
    sort_array,
    struct,
    when,
    xxhash64,
)
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from threadmood.llm.batches import (
    ARROW_BATCH_BYTES,
    Columns,
    split_batches,
    map_batches,
    map_groups,
)
from threadmood.llm.bin_completion import complete_bins
from threadmood.llm.inputs import doc_id, load_tokenizer, text_or_empty
from threadmood.llm.joins import with_row_numbers
from threadmood.llm.words import from_raw_bytes, lengths_to_offsets, to_raw_bytes

_WORDS_PER_RUN = 64
_TOKEN_ID_DTYPE = np.dtype("<u4")


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, a zero-based ``piece`` index, the piece's ``start`` in the document, its
    ``length``, and its token ``ids`` as little-endian 32-bit integers. Only a document's first
    piece can be shorter than ``capacity``. A null or empty text produces one piece containing
    ``eos_id``. Duplicate rows are processed separately, other columns are ignored, and empty input
    returns no rows. ``tokenizer_path`` must be a ``tokenizers`` JSON file readable by every
    executor.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        # Each distinct word is encoded once per batch, so larger batches cost less per byte.
        for batch in split_batches(batches, ARROW_BATCH_BYTES):
            chunks = list(split_batches([batch]))
            for chunk, encoded in zip(
                chunks, encode(tokenizer_path, [c["text"] for c in chunks])
            ):
                yield split_into_pieces(chunk, *encoded)

    def split_into_pieces(
        batch: pa.RecordBatch, ids: np.ndarray, offsets: np.ndarray
    ) -> Columns:
        ids = np.insert(ids, offsets[1:], eos_id)
        doc_lengths = np.diff(offsets) + 1
        n_pieces = -(-doc_lengths // capacity)
        doc_indices = np.repeat(np.arange(len(doc_lengths)), n_pieces)
        piece = np.arange(len(doc_indices)) - lengths_to_offsets(n_pieces)[doc_indices]
        end = doc_lengths[doc_indices] - (n_pieces[doc_indices] - 1 - piece) * capacity
        length = np.minimum(end, capacity)
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": piece,
            "start": end - length,
            "length": length,
            "ids": from_raw_bytes(
                ids.view(np.uint8),
                lengths_to_offsets(length) * _TOKEN_ID_DTYPE.itemsize,
            ),
        }

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_batches(docs.select(doc_id(), text_or_empty()), tokenize_batches, schema)


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    pieces_per_group: int = 4096,
    max_steps: int = 10_000,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, packing contiguously from 0.

    A full-length piece forms its own sequence. Shorter pieces are hash-partitioned into groups of
    about ``pieces_per_group``, regardless of source, and each group is packed by bin completion
    with a search budget of ``max_steps``. Every row is packed, including duplicates; a ``length``
    that is null or outside 1 to ``capacity`` raises an error. Existing ``sequence_id`` and
    ``offset`` columns are replaced, and all others are preserved. Empty input returns no rows.
    """
    length = col("length").cast("bigint")
    length_error = raise_error(f"the length of a piece must be from 1 to {capacity}")
    validated_length = (
        when(length.between(1, capacity), length)
        .otherwise(length_error)
        .alias("length")
    )
    numbered = with_row_numbers(
        pieces.select(struct("*").alias("row"), validated_length), "pieces"
    )
    short_pieces = numbered.filter(length < capacity)
    n_groups = short_pieces.count() // pieces_per_group + 1

    def pack_group(group: pa.Table) -> Columns:
        group = group.sort_by("row_no")
        lengths = group["length"].to_pylist()
        row_numbers = group["row_no"].to_numpy()
        rows_by_size = defaultdict(list)
        for row, size in enumerate(lengths):
            rows_by_size[size].append(row)
        sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
        for sizes in complete_bins(lengths, capacity, max_steps):
            rows = [rows_by_size[size].pop() for size in sizes]
            sequence_ids[rows], offsets[rows] = (
                row_numbers[rows[0]],
                lengths_to_offsets(sizes)[:-1],
            )
        return {"row": group["row"], "sequence_id": sequence_ids, "offset": offsets}

    bucketed = short_pieces.withColumn("group", pmod(xxhash64("row_no"), lit(n_groups)))
    schema = (
        f"{numbered.select('row').schema.toDDL()}, sequence_id bigint, offset bigint"
    )
    packed = map_groups(bucketed, ["group"], pack_group, schema).union(
        numbered.filter(length == capacity).select("row", "row_no", lit(0))
    )
    passthrough_cols = [
        name for name in pieces.columns if name.lower() not in ("sequence_id", "offset")
    ]
    return packed.select(
        *(col("row")[name].alias(name) for name in passthrough_cols),
        "sequence_id",
        "offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select("sequence_id", ids, "pieces.doc_id", "pieces.offset")
        .toDF("sequence_id", "ids", "doc_ids", "offsets")
    )


def encode(
    path: str, slices: Sequence[pa.Array]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield concatenated token ids and text offsets for each slice, adding no special tokens."""
    tokenizer = load_tokenizer(path)
    token_byte_lengths = _load_token_byte_lengths(path)
    if token_byte_lengths is None or not any(
        to_raw_bytes(texts)[0].size for texts in slices
    ):
        yield from (_encode_texts(tokenizer, texts) for texts in slices)
        return

    words, offsets_by_slice = zip(*map(_split_words, slices))
    words = pa.chunked_array(words).dictionary_encode().combine_chunks()
    ids_by_word = _encode_words(tokenizer, token_byte_lengths, words.dictionary)
    start = 0
    for word_offsets in offsets_by_slice:
        encoded_words = ids_by_word.take(
            words.indices[start : start + word_offsets[-1]]
        )
        yield encoded_words.flatten().to_numpy(), encoded_words.offsets.to_numpy()[
            word_offsets
        ]
        start += word_offsets[-1]


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts where tokenization is unaffected; return the words and per-text word offsets."""
    data, offsets = to_raw_bytes(texts)
    is_boundary = _word_start_mask(data)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_raw_bytes(data, boundaries), np.searchsorted(boundaries, offsets)


def _encode_words(
    tokenizer: Tokenizer, token_byte_lengths: np.ndarray, words: pa.Array
) -> pa.Array:
    """Return the token ids for each word.

    Words are encoded in concatenated runs, split wherever joining two words could change their ids.
    """
    data, byte_offsets = to_raw_bytes(words)
    is_run_boundary = ~_word_start_mask(data)[byte_offsets]
    is_run_boundary[::_WORDS_PER_RUN] = True
    ids, _ = _encode_texts(
        tokenizer, from_raw_bytes(data, byte_offsets[is_run_boundary])
    )
    token_ends = np.cumsum(token_byte_lengths[ids], dtype=np.uint32)
    token_offsets = np.searchsorted(token_ends, byte_offsets.astype(np.uint32), "right")
    return pa.LargeListArray.from_arrays(token_offsets, ids)


def _encode_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    ids = [
        np.array(
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            _TOKEN_ID_DTYPE,
        )
        for text in texts.cast(pa.large_string()).to_pylist()
    ]
    return np.concatenate([np.zeros(0, _TOKEN_ID_DTYPE), *ids]), lengths_to_offsets(
        [len(tokens) for tokens in ids]
    )


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Mark spaces that follow a visible character, over all UTF-8 byte offsets including the end.

    The byte-level regex never matches across these offsets, so splitting there preserves token ids.
    """
    spaces = np.flatnonzero(data[2:] == ord(" ")) + 2
    prev_byte = data[spaces - 1]
    lead_byte = data[spaces - 2]
    is_start = np.zeros(len(data) + 1, bool)
    # Two-byte characters from U+00C0 onwards are never whitespace.
    is_start[spaces] = (prev_byte > ord(" ")) & (prev_byte <= ord("~")) | (
        lead_byte >= 0xC3
    )
    return is_start


@functools.cache
def _load_token_byte_lengths(path: str) -> np.ndarray | None:
    """Return byte lengths by token id, or None if the tokenizer is not plain byte-level BPE."""
    tokenizer = load_tokenizer(path)
    model = tokenizer.model
    pre_tokenizer = tokenizer.pre_tokenizer
    vocabulary = tokenizer.get_vocab()
    added_tokens = tokenizer.get_added_tokens_decoder()
    if (
        tokenizer.normalizer is not None
        or not isinstance(pre_tokenizer, ByteLevel)
        or (pre_tokenizer.use_regex, pre_tokenizer.add_prefix_space) != (True, False)
        or not isinstance(model, BPE)
        or model.continuing_subword_prefix
        or model.end_of_word_suffix
        or not vocabulary.keys() >= set(ByteLevel.alphabet())
        or any(
            " " in token.content or token.lstrip or token.rstrip
            for token in added_tokens.values()
        )
    ):
        return None
    lengths = np.zeros(max(vocabulary.values()) + 1, np.uint32)
    lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]
    lengths[list(added_tokens)] = [
        len(token.content.encode()) for token in added_tokens.values()
    ]
    return lengths
