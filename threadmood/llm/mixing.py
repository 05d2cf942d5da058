"""Mix sources according to target weights by sampling fixed-length blocks of words.

Each source's documents are concatenated and split into blocks. Every output shard samples how many
of its slots go to each source, and a source's ``k``-th slot gets the ``k``-th block of a
pseudorandom permutation, so no block repeats within an epoch. Only positions are shuffled; texts
are joined in at the end if needed.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from threadmood.llm.batches import Columns, map_batches
from threadmood.llm.inputs import WORD_PATTERN, doc_id, text_or_empty
from threadmood.llm.joins import max_total_slices, hash_to_unit_interval
from threadmood.llm.words import lengths_to_offsets, mix64
from threadmood.operators.ordering import add_running_totals, top_k_per_group
from threadmood.workspace import materialise

MAX_SOURCES = 100_000
_FEISTEL_STEPS = 6

Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]


@dataclass(frozen=True)
class SourceMix:
    """A sampled mix of sources.

    ``layout`` holds each document's offset in its source; ``slots`` maps output slots to blocks.
    """

    docs: DataFrame
    layout: DataFrame
    slots: DataFrame
    block_words: int

    def spans(self) -> DataFrame:
        """Return the document spans in each ``shard`` and ``slot``, measured in words."""
        return self._spans().select(
            "shard", "slot", "position", "key.doc_id", "start", "length"
        )

    def usage(self) -> DataFrame:
        """Return each document's ``size``, source size and ``target``, and words ``taken``."""
        join_keys = ["source_no", "offset"]
        sampled_counts = (
            self._spans().groupBy(*join_keys).agg(F.sum("length").alias("taken"))
        )
        return (
            self.layout.filter("size > 0")
            .join(sampled_counts, join_keys, "left")
            .unionByName(self.layout.filter("size = 0"), allowMissingColumns=True)
            .select("key.doc_id", "size", "source_size", "target", "taken")
            .fillna({"taken": 0})
        )

    def blocks(self) -> DataFrame:
        """Return the ``words`` for each ``shard`` and ``slot``."""
        span = struct("shard", "slot", "position", "start", "length")
        spans_by_doc = (
            self._spans().groupBy("key").agg(collect_list(span).alias("spans"))
        )
        words = F.slice(
            "words", (col("start") + 1).cast("int"), col("length").cast("int")
        )
        sorted_spans = sort_array(
            collect_list(struct("position", words.alias("words")))
        )
        return (
            self._with_rows(spans_by_doc)
            .select(
                "spans",
                regexp_extract_all("row.text", lit(WORD_PATTERN), 0).alias("words"),
            )
            .select(inline("spans"), "words")
            .groupBy("shard", "slot")
            .agg(flatten(sorted_spans["words"]).alias("words"))
        )

    def documents(self) -> DataFrame:
        """Return each document unchanged, once for every time its first word is sampled."""
        return self._with_rows(self._spans().filter("start = 0").select("key")).select(
            "row.*"
        )

    def _spans(self) -> DataFrame:
        offset = col("offset")
        end = col("offset") + col("size")
        first_block, last_block = (
            floor(word_idx / self.block_words) for word_idx in (offset, end - 1)
        )
        block_start = col("block") * self.block_words
        start = greatest(offset, block_start)
        length = least(end, block_start + col("n_words")) - start
        return (
            self.layout.filter("size > 0")
            .withColumn("block", explode(sequence(first_block, last_block)))
            .join(self.slots.hint("merge"), ["source_no", "block"])
            .withColumns({"position": start - block_start, "start": start - offset})
            .withColumn("length", length)
            .filter("length > 0")
        )

    def _with_rows(self, sampled: DataFrame) -> DataFrame:
        keyed_docs = self.docs.select(_document_key(), struct("*").alias("row"))
        return sampled.join(
            top_k_per_group(keyed_docs, ["key"], ["key"], 1, "copy"), "key"
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 1024,
    blocks_per_shard: int = 4096,
    seed: int = 0,
) -> SourceMix:
    """Sample ``total_share`` times the corpus word count, allocated across sources by weight.

    ``weights`` is either a mapping from source to weight (default 0) or a function that takes all
    sources, sorted with null last. No word is sampled more than ``max_epochs`` times; a source's
    shortfall is redistributed to the others. Each source contributes its target, rounded to whole
    words. The sample depends only on the rows and the seed, not on partitioning.

    Null is treated as a separate source. Null and empty texts have size 0 and are never sampled;
    long texts span multiple blocks. Duplicate rows are counted separately, and rows with the same
    id, source and text are interchangeable in the output. Other columns do not affect sampling.
    Empty input returns an empty mix. More than ``MAX_SOURCES`` sources raises ``ValueError``,
    because targets are computed on the driver.
    """
    spark = docs.sparkSession
    size = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint").alias("size")
    source = col("source").cast("string").alias("source")
    doc_sizes = materialise(
        docs.select(_document_key(), source, size), "document-sizes"
    )

    totals = doc_sizes.groupBy("source").agg(F.sum("size"), count("*"))
    totals = totals.orderBy(asc_nulls_last("source")).limit(MAX_SOURCES + 1).collect()
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"there are more than {MAX_SOURCES} sources; group them before mixing"
        )
    names, sizes, n_docs = ([row[i] for row in totals] for i in range(3))
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    limits = [max_epochs * size for size in sizes]
    targets = allocate_by_weight(
        Fraction(total_share) * sum(sizes), source_weights, limits
    )

    docs_per_slice = sum(n_docs) // max_total_slices(docs) + 1
    sources = {
        "name": pa.array(names, pa.string()),
        "source_no": pa.array(range(len(names)), pa.int32()),
        "source_size": pa.array(sizes, pa.int64()),
        "target": pa.array(map(float, targets), pa.float64()),
        "n_slices": pa.array([n // docs_per_slice + 1 for n in n_docs], pa.int64()),
    }
    layout = _assign_offsets(doc_sizes, spark.createDataFrame(pa.table(sources)), seed)
    target_words = np.array([round(target) for target in targets], np.int64)
    sampler = BlockSampler(
        np.array(sizes, np.int64), target_words, block_words, blocks_per_shard, seed
    )
    return SourceMix(
        docs, materialise(layout, "source-layout"), sampler.slots(spark), block_words
    )


def allocate_by_weight(
    total: Fraction, weights: Sequence[float], limits: Sequence[int]
) -> list[Fraction]:
    """Allocate ``total`` by weight, redistributing any excess over a limit among the rest."""
    if any(weight < 0 for weight in weights):
        raise ValueError("weights must not be negative")
    nonzero_weights = {
        i: Fraction(weight) for i, weight in enumerate(weights) if weight
    }
    allocations = [Fraction(0)] * len(limits)
    remaining_weight = sum(nonzero_weights.values())
    for i in sorted(nonzero_weights, key=lambda i: limits[i] / nonzero_weights[i]):
        allocations[i] = min(
            total * nonzero_weights[i] / remaining_weight, Fraction(limits[i])
        )
        total = total - allocations[i]
        remaining_weight = remaining_weight - nonzero_weights[i]
    return allocations


def _document_key() -> Column:
    content_hash = xxhash64(isnull("source"), "source", text_or_empty())
    return struct(doc_id(), content_hash.alias("content")).alias("key")


def _assign_offsets(doc_sizes: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Assign each document a word ``offset`` within its source, in pseudorandom order."""
    joined = doc_sizes.join(broadcast(sources), col("source").eqNullSafe(col("name")))
    joined = joined.withColumn("place", xxhash64("key", lit(seed)))
    slice_id = floor(hash_to_unit_interval(col("place")) * col("n_slices"))
    with_totals = add_running_totals(
        joined, ["source_no"], ["place", "key"], {"end": col("size")}, slice_id
    )
    offset = (col("end") - col("size")).alias("offset")
    return with_totals.select(
        "key", "size", "source_no", "source_size", "target", offset
    )


@dataclass(frozen=True)
class BlockSampler:
    """Assigns blocks to output slots. Any task can compute any shard from these fields alone."""

    sizes: np.ndarray
    wanted: np.ndarray
    block_words: int
    blocks_per_shard: int
    seed: int

    @property
    def quotas(self) -> np.ndarray:
        """The number of slots each source needs to reach its target word count."""
        epochs, remainder = np.divmod(self.wanted, np.maximum(self.sizes, 1))
        return epochs * self._blocks(self.sizes) + self._blocks(remainder)

    @property
    def n_shards(self) -> int:
        """The number of shards needed for all slots; only the last shard may be partial."""
        return -(-int(self.quotas.sum()) // self.blocks_per_shard)

    def slots(self, spark: SparkSession) -> DataFrame:
        """Return the block assignment for every slot in every shard."""

        def generate_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                yield from map(self.shard_slots, batch["id"].to_pylist())

        schema = "shard bigint, slot int, source_no int, block bigint, n_words bigint"
        return map_batches(spark.range(self.n_shards), generate_slots, schema)

    def shard_counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return per-source slot counts for all preceding shards combined, and for this shard.

        The shard range is bisected until one shard remains, splitting the range's slots with a
        multinomial draw at each step. Independent draws would violate the targets and limits.
        """
        low, high, counts = 0, self.n_shards, self.quotas
        preceding_counts = np.zeros_like(counts)
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self.seed, low, high])
            lower_counts = np.zeros_like(counts)
            while (
                n_unfilled := (middle - low) * self.blocks_per_shard
                - lower_counts.sum()
            ):
                remaining = counts - lower_counts
                lower_counts += np.minimum(
                    rng.multinomial(n_unfilled, remaining / remaining.sum()), remaining
                )
            if shard < middle:
                high, counts = middle, lower_counts
            else:
                low = middle
                counts = counts - lower_counts
                preceding_counts = preceding_counts + lower_counts
        return preceding_counts, counts

    def shard_slots(self, shard: int) -> Columns:
        """Return the source, block and word count for each slot in a shard."""
        preceding_counts, counts = self.shard_counts(shard)
        source = np.repeat(np.arange(len(counts)), counts)
        sample_idx = (preceding_counts - lengths_to_offsets(counts)[:-1])[
            source
        ] + np.arange(len(source))
        size = self.sizes[source]
        epoch, index = np.divmod(sample_idx, self._blocks(size))
        # A partial block always comes last in its epoch, so the word count before a slot is known.
        remaining_words = (
            np.minimum(size, self.wanted[source] - epoch * size)
            - index * self.block_words
        )
        n_full = size // self.block_words
        key = mix64(
            mix64((source << 32 | epoch).astype(np.uint64)) + np.uint64(self.seed)
        )
        block, is_full = index.copy(), index < n_full
        block[is_full] = permute(index[is_full], n_full[is_full], key[is_full])
        return {
            "shard": np.full(len(source), shard),
            "slot": np.random.default_rng([self.seed, shard]).permutation(len(source)),
            "source_no": source,
            "block": block,
            "n_words": np.minimum(remaining_words, self.block_words),
        }

    def _blocks(self, n_words: np.ndarray) -> np.ndarray:
        return -(-n_words // self.block_words)


def permute(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Map each index through a pseudorandom permutation of ``range(size)`` determined by ``key``.

    Uses a Feistel network over a power-of-four domain, with cycle walking for out-of-range values.
    """
    value = index.astype(np.uint64)
    size = size.astype(np.uint64)
    half_bits = ((np.frexp(size)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(value))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        high = value[pending] >> bits
        low = value[pending] & mask
        for step in range(_FEISTEL_STEPS):
            high, low = low, high ^ (mix64(key[pending] + (low << 3 | step)) & mask)
        value[pending] = high << bits | low
        pending = pending[value[pending] >= size[pending]]
    return value.astype(np.int64)
