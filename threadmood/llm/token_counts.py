"""Exact token counts, with large documents tokenized in parallel as overlapping chunks.

Splitting a text changes the tokens near the boundary, so adjacent chunks overlap and are merged at
a *unit* that has the same offsets in both encodings. The result matches encoding the full text:

- For a SentencePiece BPE model, a unit is a piece. A sequence of pieces is the BPE encoding of its
  text if and only if every adjacent pair is the encoding of its own text, and every pair in the
  merged sequence comes from one of the two chunks.
- For a ``tokenizers`` file, a unit is a pre-token. Pre-tokens are matched left to right and encoded
  independently, so once two scans align they stay aligned.

Units near a chunk boundary are ignored, because the boundary may have split a special token or
introduced a dummy prefix.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    array_position,
    col,
    count,
    every,
    get,
    isnotnull,
    isnull,
    lead,
    lit,
    octet_length,
    when,
)
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from threadmood.llm.batches import Columns, map_texts
from threadmood.llm.inputs import doc_id, load_tokenizer, text_or_empty
from threadmood.llm.joins import with_row_numbers
from threadmood.workspace import materialise

GUARD_CHARS = 64
GUARD_UNITS = 2
WIDENING_FACTOR = 4

_UNITS_SCHEMA = "struct<spans: array<bigint>, tokens_before: array<bigint>>"


def count_tokens(
    docs: DataFrame, tokenizer: str, chunk_chars: int = 32_768, overlap_chars: int = 256
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and the exact ``n_tokens`` for each document.

    ``tokenizer`` is the path to a SentencePiece BPE ``.model`` or a ``tokenizers`` JSON file, and
    must exist on every executor. No special tokens are added. If two adjacent chunks share no unit,
    the text is retried with a larger overlap, in the worst case until it fits in a single chunk.
    ``n_chunks`` and ``overlap`` describe the final chunking.

    Null and empty texts have zero tokens. Duplicate rows are preserved, other columns are ignored,
    and an empty input returns no rows.
    """
    if chunk_chars < 1 or overlap_chars < 1:
        raise ValueError("chunks and overlaps must have a positive length")

    def count_unchunked(batch: pa.RecordBatch) -> Columns:
        model = load_tokenizer(tokenizer)
        counts = [_count_text_tokens(model, text) for text in batch["text"].to_pylist()]
        return {
            "doc_id": batch["doc_id"],
            "n_bytes": batch["n_bytes"],
            "n_tokens": counts,
        }

    n_bytes = octet_length(text_or_empty()).cast("bigint").alias("n_bytes")
    texts = docs.select(doc_id(), text_or_empty(), n_bytes)
    is_short = col("n_bytes") <= chunk_chars + overlap_chars
    counts = map_texts(
        texts.filter(is_short),
        count_unchunked,
        "doc_id bigint, n_bytes bigint, n_tokens bigint",
    ).withColumns({"n_chunks": lit(1), "overlap": lit(0).cast("bigint")})

    pending = with_row_numbers(texts.filter(~is_short), "long-texts")
    overlap = overlap_chars
    while not pending.isEmpty():
        chunks = _split_into_chunks(
            pending, max(chunk_chars, overlap), overlap
        ).repartition("row_no", "start")
        merged = materialise(
            _merge_chunk_counts(_encode_chunks(chunks, tokenizer, overlap)),
            "spliced-counts",
        )
        completed = pending.join(merged.dropna(), "row_no").withColumn(
            "overlap", lit(overlap)
        )
        counts = counts.union(completed.select(counts.columns))
        failed = merged.filter(isnull("n_tokens"))
        if failed.isEmpty():
            break
        pending = materialise(
            pending.join(failed, "row_no", "left_semi"), "unaligned-texts"
        )
        overlap *= WIDENING_FACTOR
    return counts


def _count_text_tokens(model: Tokenizer | SentencePieceProcessor, text: str) -> int:
    if isinstance(model, Tokenizer):
        return len(model.encode_batch_fast([text], add_special_tokens=False)[0])
    return len(model.encode(text))


def _tokenize_units(
    model: Tokenizer | SentencePieceProcessor, text: str
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the token count, and each unit's character offset and first token index."""
    if isinstance(model, Tokenizer):
        encoding = model.encode(text, add_special_tokens=False)
        starts = [start for start, _ in encoding.offsets]
        unit_ids = encoding.word_ids
    else:
        # All byte-fallback pieces of a character share the same start offset.
        offsets = model.encode(text, out_type="offset_mapping")["offsets"]
        starts = unit_ids = [start for start, _ in offsets]
    first_token_indices = np.flatnonzero(np.diff(unit_ids, prepend=-1))
    return (
        len(starts),
        np.array(starts, np.int64)[first_token_indices],
        first_token_indices,
    )


def _split_into_chunks(texts: DataFrame, stride: int, overlap: int) -> DataFrame:
    def split_batch(batch: pa.RecordBatch) -> Columns:
        chunks = [
            (row_no, start, text[start : start + stride + overlap])
            for row_no, text in zip(
                batch["row_no"].to_pylist(), batch["text"].to_pylist()
            )
            for start in range(0, max(len(text) - overlap, 1), stride)
        ]
        return dict(zip(("row_no", "start", "text"), zip(*chunks)))

    schema = "row_no bigint, start bigint, text string"
    return map_texts(texts.select("row_no", "text"), split_batch, schema)


def _encode_chunks(chunks: DataFrame, tokenizer: str, overlap: int) -> DataFrame:
    """Return each chunk's token count and the units in its head and tail overlaps."""

    def summarise_chunk(text: str, start: int) -> tuple[int, dict, dict]:
        n_tokens, offsets, tokens_before = _tokenize_units(
            load_tokenizer(tokenizer), text
        )
        interior = np.arange(GUARD_UNITS, len(offsets) - GUARD_UNITS)
        starts = offsets[interior] + start
        ends = offsets[interior + 1] + start

        def get_overlap_units(offset: int) -> dict:
            in_overlap = (starts >= offset + GUARD_CHARS) & (
                ends <= offset + overlap - GUARD_CHARS
            )
            spans = (starts << 32 | ends)[in_overlap]
            return {
                "spans": spans,
                "tokens_before": tokens_before[interior[in_overlap]],
            }

        return (
            n_tokens,
            get_overlap_units(start),
            get_overlap_units(start + len(text) - overlap),
        )

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        summaries = map(
            summarise_chunk, batch["text"].to_pylist(), batch["start"].to_pylist()
        )
        columns = dict(zip(("n_tokens", "head", "tail"), zip(*summaries)))
        return {"row_no": batch["row_no"], "start": batch["start"], **columns}

    schema = f"row_no bigint, start bigint, n_tokens bigint, head {_UNITS_SCHEMA}, tail {_UNITS_SCHEMA}"
    return map_texts(chunks, encode_batch, schema)


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Aggregate ``n_tokens`` per text, returning null if two adjacent chunks share no unit."""
    merge_span = array_min(array_intersect("tail.spans", "next.spans"))

    def count_tokens_before_merge(units_col: str) -> Column:
        position = array_position(f"{units_col}.spans", merge_span).cast("int")
        return get(f"{units_col}.tokens_before", position - 1)

    contribution = when(isnull("next"), col("n_tokens")).otherwise(
        count_tokens_before_merge("tail") - count_tokens_before_merge("next")
    )
    chunk_window = Window.partitionBy("row_no").orderBy("start")
    return (
        chunks.withColumn("next", lead("head").over(chunk_window))
        .select("row_no", contribution.alias("share"))
        .groupBy("row_no")
        .agg(
            when(every(isnotnull("share")), F.sum("share")).alias("n_tokens"),
            count("*").cast("int").alias("n_chunks"),
        )
    )
