"""Queries that run each corpus operator on a data directory with production settings."""

from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    transform,
    zeroifnull,
)

from threadmood.llm.exact_dedup import mark_duplicates
from threadmood.llm.inputs import (
    WHITESPACE_PATTERN,
    doc_id,
    read_documents,
    read_labels,
    tokenizer_path,
    text_or_empty,
)
from threadmood.llm.jaccard_join import find_near_duplicate_groups
from threadmood.llm.licence_scan import scan_licences
from threadmood.llm.mixing import SourceMix, mix_sources
from threadmood.llm.packing import tokenize_and_split, pack_pieces
from threadmood.llm.quality_classifier import QualityClassifier
from threadmood.llm.quality_rules import evaluate_quality
from threadmood.llm.secret_scan import (
    RandomnessModel,
    generate_labelled_tokens,
    scan_secrets,
)
from threadmood.llm.sharding import (
    assign_shards,
    uniform_shard_weights,
    rendezvous_shard,
)
from threadmood.llm.token_counts import count_tokens
from threadmood.workspace import materialise

SOURCE_WEIGHTS = (3, 1, 2)
N_SHARDS = 24
CONTEXT_TOKENS = 4096
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
MIN_QUALITY_SCORE = 0.3


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set reserved for evaluation."""
    return coalesce(crc32(doc_id().cast("string")) % 5 == 0, lit(False))


def fit_quality_classifier(docs: DataFrame, data_dir: str) -> QualityClassifier:
    """Train a quality classifier on the documents, excluding held-out labels."""
    labels_df = read_labels(docs.sparkSession, data_dir)
    return QualityClassifier.fit(docs, labels_df.filter(~is_held_out()))


def text_without_whitespace() -> Column:
    """Return the exact deduplication key: the text with whitespace removed."""
    return regexp_replace(text_or_empty(), WHITESPACE_PATTERN, "")


def longest_first() -> Column:
    """Return a sort key that ranks the longest text first among exact duplicates."""
    return -length(text_or_empty())


def build_training_mix(docs: DataFrame) -> SourceMix:
    """Build a mix 1.5x the corpus size, cycling source weights 3, 1, 2, with at most 2 epochs."""

    def cycle_weights(sources: list[str | None]) -> list[int]:
        return list(islice(cycle(SOURCE_WEIGHTS), len(sources)))

    return mix_sources(docs, cycle_weights, total_share=1.5, max_epochs=2)


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each piece's position in a 2,048-token sequence and a checksum of its token IDs."""
    tokenizer = tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    pieces_df = tokenize_and_split(docs, tokenizer, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return build_training_mix(read_documents(spark, data_dir)).usage()


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 0.9 on three-word shingles."""
    return find_near_duplicate_groups(
        read_documents(spark, data_dir), width=3, threshold=0.9
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with 24 shards, and its shard after adding a 25th."""
    text_bytes = text_or_empty().cast("binary")
    checksums_df = read_documents(spark, data_dir).select(
        doc_id(),
        (length(text_bytes).cast("bigint") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded_df = assign_shards(
        materialise(checksums_df, "document-checksums"),
        uniform_shard_weights(N_SHARDS),
        ties=["text_crc32", "size"],
    )
    return sharded_df.withColumn(
        "grown_shard", rendezvous_shard("doc_id", uniform_shard_weights(N_SHARDS + 1))
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, counts by kind and a digest of the regex matches."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span.kind == kind)
        return size(matching_spans).cast("bigint").alias(f"n_{kind}")

    docs = read_documents(spark, data_dir)
    pattern_spans = F.filter("spans", lambda span: span.kind != "random")
    return scan_secrets(
        docs, RandomnessModel.fit(generate_labelled_tokens(docs))
    ).select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans("random"),
    )


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences, phrase match positions and maximum template coverage."""

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return scan_licences(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size("mentions").cast("bigint").alias("n_base"),
        array_min("mentions.start").alias("first_word"),
        array_max("mentions.start").alias("last_word"),
        format_labels(col("mentions.label")).alias("base_labels"),
        format_labels(concat("mentions.label", "notices.label")).alias("labels"),
        zeroifnull(array_max("notices.coverage")).alias("score"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the rule and outlier checks."""
    return evaluate_quality(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.round("distance", 6).alias("distance"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group texts that are identical ignoring whitespace and mark the longest in each as kept."""
    docs = read_documents(spark, data_dir)
    columns = [doc_id(), sha2(text_without_whitespace(), 256).alias("text_sha256")]
    marked_df = mark_duplicates(
        docs, text_without_whitespace(), longest_first(), columns
    )
    return marked_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count SentencePiece tokens per document and flag documents over the context length."""
    tokenizer = tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    counts_df = count_tokens(read_documents(spark, data_dir), tokenizer)
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts_df.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, training without held-out labels."""
    docs = read_documents(spark, data_dir).select(doc_id(), "text")
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    scored_df = fit_quality_classifier(docs, data_dir).score(docs)
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and return one row per piece."""
    return build_packing_plan(read_documents(spark, data_dir), tokenizer_dir)
