"""Exact deduplication by 128-bit content hash, with a byte comparison within each hash group."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    first,
    isnull,
    lit,
    md5,
    row_number,
    struct,
    unhex,
)

from threadmood.llm.inputs import doc_id, text_or_empty
from threadmood.llm.joins import split_by_bloom_filter, with_row_numbers
from threadmood.operators.skew import explode_salts, find_hot_keys, hash_salt
from threadmood.workspace import materialise

_DEDUP_COLUMNS = ("keep_id", "group_size", "kept")


def content_hash(content: Column) -> Column:
    """Return the 16-byte MD5 hash. Crafted collisions are harmless as content is also compared."""
    # If the hash were nullable, a join would recompute it for every text just for the null check.
    return coalesce(unhex(md5(content)), lit(b""))


def mark_duplicates(
    docs: DataFrame,
    content: Column | None = None,
    rank: Column | None = None,
    columns: Sequence[Column | str] = ("*",),
    digest: Callable[[Column], Column] = content_hash,
) -> DataFrame:
    """Return ``columns`` for every row, followed by ``keep_id``, ``group_size`` and ``kept``.

    Rows with byte-identical ``content`` (the text by default; null counts as empty) form a group.
    Exactly one row per group is kept: the first by ``rank``, if given, then by ``doc_id`` with null
    ids last. Identical rows all count towards the group size, and at most one of them is kept.
    The three output columns replace input columns of the same name. Empty input returns no rows.
    """
    marked = _mark_by_digest(docs, content, rank, columns, digest)
    passthrough_cols = [
        name
        for name in marked.select("row.*").columns
        if name.lower() not in _DEDUP_COLUMNS
    ]
    return marked.select(
        *(col("row")[name].alias(name) for name in passthrough_cols), *_DEDUP_COLUMNS
    )


def drop_duplicates(
    docs: DataFrame, content: Column | None = None, rank: Column | None = None
) -> DataFrame:
    """Return the rows kept by :func:`mark_duplicates`, with all columns unchanged."""
    return (
        _mark_by_digest(docs, content, rank, ["*"], content_hash)
        .filter("kept")
        .select("row.*")
    )


def _mark_by_digest(
    docs: DataFrame,
    content: Column | None,
    rank: Column | None,
    columns: Sequence[Column | str],
    digest: Callable[[Column], Column],
) -> DataFrame:
    """Mark duplicates, counting hashes first to avoid shuffling rows with a unique hash."""
    content = text_or_empty() if content is None else coalesce(content, lit(""))
    sort_key = struct(
        (lit(0) if rank is None else rank).alias("rank"),
        isnull("doc_id").alias("has_no_id"),
        doc_id(),
    )
    hashed = docs.select(
        struct(*columns).alias("row"),
        sort_key.alias("order"),
        content.cast("binary").alias("content"),
    ).withColumn("digest", digest(col("content")))

    duplicate_hashes = materialise(
        hashed.groupBy("digest").count().filter("count > 1"), "shared-hashes"
    )
    unique_rows, candidates = split_by_bloom_filter(hashed, duplicate_hashes, "digest")
    hot_keys = find_hot_keys(duplicate_hashes, "digest", "count")
    return (
        unique_rows.select("row", "order.doc_id", lit(1).cast("bigint"), lit(True))
        .toDF("row", *_DEDUP_COLUMNS)
        .union(_mark_small_groups(candidates.join(hot_keys, "digest", "left_anti")))
        .union(_mark_hot_groups(hashed.join(hot_keys, "digest")))
    )


def _mark_small_groups(df: DataFrame) -> DataFrame:
    ordered_window = Window.partitionBy("digest", "content").orderBy("order")
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.select(
        "row",
        first("order.doc_id").over(group_window),
        count("*").over(group_window),
        row_number().over(ordered_window) == 1,
    )


def _mark_hot_groups(df: DataFrame) -> DataFrame:
    """Mark duplicates for hot keys using map-side aggregation and a salted join."""
    df = with_row_numbers(df, "hot-copies")
    groups = df.groupBy("digest", "content", "n_salts").agg(
        F.min(struct("order", "row_no")).alias("keeper"), count("*").alias("group_size")
    )
    return (
        df.withColumn("salt", hash_salt("row_no"))
        .join(groups.withColumn("salt", explode_salts()), ["digest", "salt", "content"])
        .select(
            "row", "keeper.order.doc_id", "group_size", expr("row_no = keeper.row_no")
        )
    )
