"""Upsert logic for a comment store that keeps the latest version of each comment.

Each row records its source and a hash of its text at the initial load. Merging pages is therefore
idempotent and order-independent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from threadmood.functions.text import digest
from threadmood.functions.videos import author_or_unknown
from threadmood.operators.deliveries import deduplicate_by_id
from threadmood.operators.ordering import top_k_per_group

STORE_SCHEMA = (
    "comment_id string, video_id string, author_id string, published_at string, "
    "comment_text string, seen_at timestamp, page_id bigint, item_no int, first_text binary"
)

# Initial records have a null page_id, so they sort before any page with the same timestamp.
_RECENCY_COLUMNS = ("seen_at", "page_id", "item_no")


def _text_key() -> Column:
    return coalesce(digest(col("comment_text")), lit(b""))


def build_initial_records(comments_df: DataFrame) -> DataFrame:
    """Deduplicate collected comments and convert them to the store's initial records."""
    deduplicated_df = deduplicate_by_id(
        comments_df,
        "comment_id",
        "video_id",
        author_or_unknown(col("author_id")).alias("author_id"),
        "published_at",
        "comment_text",
        col("received_at").alias("seen_at"),
    )
    null_page_cols = {
        "page_id": lit(None).cast("bigint"),
        "item_no": lit(None).cast("int"),
    }
    return deduplicated_df.withColumns({**null_page_cols, "first_text": _text_key()})


def get_upsert_records(items_df: DataFrame, store_df: DataFrame) -> DataFrame:
    """Return each comment's latest page item if it is new or more recent than the stored row."""
    valid_df = items_df.filter(col("comment_id").isNotNull()).withColumnRenamed(
        "fetched_at", "seen_at"
    )
    latest_df = top_k_per_group(
        valid_df, ["comment_id"], [desc(name) for name in _RECENCY_COLUMNS], 1, "age"
    )
    existing_df = store_df.select(
        "comment_id", struct(*_RECENCY_COLUMNS).alias("known"), "first_text"
    )
    return (
        latest_df.join(existing_df, "comment_id", "left")
        .filter(isnull("known") | (struct(*_RECENCY_COLUMNS) > col("known")))
        .select(*store_df.columns)
    )


def with_upsert_status(store_df: DataFrame) -> DataFrame:
    """Label each stored comment as 'inserted', 'updated' or 'unchanged' since the initial load."""
    outcome = (
        when(isnull("first_text"), "inserted")
        .when(isnotnull("page_id") & (col("first_text") != _text_key()), "updated")
        .otherwise("unchanged")
    )
    return store_df.withColumn("outcome", outcome).drop(
        "page_id", "item_no", "first_text"
    )
