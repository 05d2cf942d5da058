"""Cleaning, splitting and auditing the labelled corpus."""

import math
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    md5,
    pmod,
    row_number,
    sort_array,
    struct,
    substring,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from threadmood.functions.arrays import nested_literal
from threadmood.functions.ratios import percent
from threadmood.functions.sentiment import (
    CLASSES,
    COUNT_COLUMNS,
    class_counts,
    is_valid_class,
)
from threadmood.functions.text import is_blank, null_if_missing
from threadmood.workspace import materialise

SPLITS = ("train", "test")
SPLIT_SEED = 42
DROP_REASONS = (
    "null_text",
    "null_category",
    "stray_category",
    "duplicate",
    "blank",
    "kept",
)

# 20% of all four-digit hex prefixes sort below this value.
_TEST_DIGEST_THRESHOLD = "3333"
_SHUFFLE_SLICES = 2**14


def invalid_reason() -> Column:
    """Return why ``clean_comment`` or ``category`` is invalid for training, or null if valid."""
    text = col("clean_comment")
    category = col("category")
    return (
        when(null_if_missing(text).isNull(), "null_text")
        .when(category.isNull(), "null_category")
        .when(~is_valid_class(category), "stray_category")
        .when(is_blank(text), "blank")
    )


def clean_rows(corpus_df: DataFrame) -> DataFrame:
    """Drop invalid rows and deduplicate by text and category, keeping the lowest ``row_id``."""
    return (
        corpus_df.filter(is_valid_class(col("category")) & invalid_reason().isNull())
        .groupBy("clean_comment", "category")
        .agg(F.min("row_id").alias("row_id"))
        .select("row_id", "clean_comment", "category")
    )


def count_drop_reasons(corpus_df: DataFrame) -> DataFrame:
    """Count the rows dropped by each cleaning step and the rows kept, including zero counts."""
    grouped_df = corpus_df.groupBy("clean_comment", "category").agg(
        F.count("*").alias("copies")
    )
    status = coalesce(invalid_reason(), lit("kept"))
    # Duplicates are dropped after nulls and invalid categories but before blanks.
    n_duplicates = when(col("fate").isin("blank", "kept"), col("copies") - 1).otherwise(
        0
    )

    def count_for_reason(reason: str) -> Column:
        if reason == "duplicate":
            return n_duplicates
        return when(col("fate") == reason, col("copies") - n_duplicates)

    totals_df = grouped_df.withColumn("fate", status).agg(
        F.sum("copies").alias("total"),
        *(
            zeroifnull(F.sum(count_for_reason(reason))).alias(reason)
            for reason in DROP_REASONS
        ),
    )
    return totals_df.unpivot("total", DROP_REASONS, "reason", "n").select(
        "reason", "n", percent(col("n"), col("total")).alias("pct")
    )


def split_by_hash(df: DataFrame) -> DataFrame:
    """Add a ``split`` column based only on a hash of the raw text, with about 20% in test."""
    is_test = substring(md5("clean_comment"), 1, 4) < _TEST_DIGEST_THRESHOLD
    return df.withColumn("split", when(is_test, "test").otherwise("train"))


def split_at_random(
    df: DataFrame, test_size: float, seed: int = SPLIT_SEED
) -> DataFrame:
    """Add a ``split`` column with exactly ``test_size`` of the clean rows, rounded up, in test."""
    shuffled_df, n_rows = _assign_random_positions(df, seed)
    # The float 0.2 is slightly greater than 1/5, which could round up to one row too many.
    n_test = math.ceil(Fraction(str(test_size)) * n_rows)
    split = when(col("place") < n_test, "test").otherwise("train")
    return shuffled_df.withColumn("split", split).drop("place")


def assign_folds(df: DataFrame, n_folds: int, seed: int = SPLIT_SEED) -> DataFrame:
    """Add a random ``fold`` to the clean rows, such that fold sizes differ by at most one."""
    shuffled_df, _ = _assign_random_positions(df, seed)
    return shuffled_df.withColumn("fold", (col("place") % n_folds).cast("int")).drop(
        "place"
    )


def _assign_random_positions(df: DataFrame, seed: int) -> tuple[DataFrame, int]:
    """Add a zero-based ``place`` in a random order derived from a seeded hash of ``row_id``.

    Rows are hashed evenly into a fixed number of buckets. Each bucket is numbered independently
    and offset by the total size of the preceding buckets. Also returns the row count. The input is
    materialised first so that counting the buckets does not compute it twice.
    """
    df = materialise(df, "clean-rows")
    row_hash = xxhash64(lit(seed), "row_id")
    bucket = pmod(row_hash, lit(_SHUFFLE_SLICES)).cast("int")
    bucket_sizes = dict(zip(*df.groupBy(bucket).count().toArrow().to_pydict().values()))
    offsets = list(
        accumulate((bucket_sizes.get(i, 0) for i in range(_SHUFFLE_SLICES)), initial=0)
    )
    window = Window.partitionBy(bucket).orderBy(row_hash, "row_id")
    position = (
        nested_literal(offsets, "array<bigint>")[bucket] + row_number().over(window) - 1
    )
    return df.withColumn("place", position), offsets[-1]


def compute_class_weights(df: DataFrame) -> DataFrame:
    """Return the row count and balanced class weight for each ``category`` present."""
    counts = {category: col(name) for category, name in COUNT_COLUMNS.items()}
    n_classes = sum((count > 0).cast("int") for count in counts.values())
    class_structs = [
        struct(
            lit(category).alias("category"),
            count.alias("n_rows"),
            try_divide(sum(counts.values()), n_classes * count).alias("weight"),
        )
        for category, count in counts.items()
    ]
    counts_df = df.agg(*class_counts(col("category")))
    return counts_df.select(inline(array(*class_structs))).filter(col("n_rows") > 0)


def _matches_split_and_category(split: str, category: int) -> Column:
    return (col("split") == split) & (col("category") == category)


def compute_class_balance(df: DataFrame) -> DataFrame:
    """Return each split's class distribution, with counts of texts empty after normalisation."""
    stats = []
    for split in SPLITS:
        for category in CLASSES:
            n_rows = count_if(_matches_split_and_category(split, category))
            is_empty = _matches_split_and_category(split, category) & (
                col("normalised_text") == ""
            )
            stats.append(
                struct(
                    lit(split).alias("split"),
                    lit(category).alias("category"),
                    n_rows.alias("n_rows"),
                    percent(n_rows, count_if(col("split") == split)).alias("pct"),
                    count_if(is_empty).alias("n_emptied"),
                )
            )
    return df.agg(array(*stats).alias("cells")).select(inline("cells"))


def find_leaked_texts(df: DataFrame) -> DataFrame:
    """Find non-empty normalised texts in both train and test, with counts of leaked test rows."""
    n_test_same_label = sum(
        count_if(_matches_split_and_category("test", category))
        * bool_or(_matches_split_and_category("train", category)).cast("int")
        for category in CLASSES
    )
    # Exclude empty texts from the train count rather than filtering, so rows are normalised once.
    is_nonempty_train = (col("split") == "train") & (col("normalised_text") != "")
    return (
        df.groupBy("normalised_text")
        .agg(
            count_if(is_nonempty_train).alias("n_train"),
            count_if(col("split") == "test").alias("n_test"),
            n_test_same_label.alias("n_test_same_label"),
        )
        .filter((col("n_train") > 0) & (col("n_test") > 0))
    )


def find_label_conflicts(df: DataFrame) -> DataFrame:
    """Find normalised texts with conflicting labels, with the majority label (null if tied)."""
    counts = {category: col(name) for category, name in COUNT_COLUMNS.items()}
    second_highest = sort_array(array(*counts.values()))[1]
    majority = coalesce(
        *(when(count > second_highest, category) for category, count in counts.items())
    )
    return (
        df.groupBy("normalised_text")
        .agg(*class_counts(col("category")), F.min("row_id").alias("first_row_id"))
        .filter(second_highest > 0)
        .select(
            "normalised_text",
            *counts.values(),
            majority.alias("majority"),
            "first_row_id",
        )
    )
