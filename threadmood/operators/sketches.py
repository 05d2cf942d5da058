"""Approximate aggregations that use bounded memory per group, regardless of group size."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    substring_index,
)

from threadmood.functions.arrays import explode_non_null
from threadmood.functions.text import word_count, words
from threadmood.functions.times import month_label, parse_timestamp, to_utc_date
from threadmood.functions.videos import author_or_unknown
from threadmood.models.sparse import ngrams
from threadmood.operators.deliveries import deduplicate_by_id
from threadmood.workspace import ship_package

# 2 ** 14 registers take at most 16 KB and have a standard error of 0.8%.
_REGISTER_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
_QUANTILES = {"p50_words": 0.5, "p90_words": 0.9, "p99_words": 0.99}


def _author_sketch() -> Column:
    return hll_sketch_agg(author_or_unknown(col("author_id")), _REGISTER_BITS)


def estimate_commenters(comments: DataFrame) -> DataFrame:
    """Estimate distinct authors per video with HyperLogLog. Duplicate rows have no effect."""
    estimate = hll_sketch_estimate(_author_sketch())
    return comments.groupBy("video_id").agg(estimate.alias("est_commenters"))


def build_daily_author_sketches(comments: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of authors per UTC publication ``day``."""
    dated = comments.withColumn(
        "day", explode_non_null(to_utc_date(parse_timestamp(col("published_at"))))
    )
    return dated.groupBy("day").agg(_author_sketch().alias("sketch"))


def roll_up_sketches(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct authors per day, month, year and overall."""
    day = col("day").cast("string")
    period_labels = {
        "day": day,
        "month": month_label(col("day")),
        "year": substring_index(day, "-", 1),
        "all": lit("all"),
    }
    periods = [
        struct(lit(grain).alias("grain"), label.alias("period_label"))
        for grain, label in period_labels.items()
    ]
    return (
        daily_sketches.select("sketch", inline(array(*periods)))
        .groupBy("grain", "period_label")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("est_commenters"))
    )


def estimate_length_quantiles(comments: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of comment word count per video."""
    n_words = word_count(col("comment_text")).alias("n_words")
    quantiles = percentile_approx(
        "n_words", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        deduplicate_by_id(comments, "comment_id", "video_id", n_words)
        .groupBy("video_id")
        .agg(
            count("*").alias("total_comments"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def estimate_frequent_terms(
    df: DataFrame, ngram_range: tuple[int, int], k: int, bucket_width: int = 1_000_000
) -> DataFrame:
    """Estimate the top ``k`` terms in ``normalised_text``, each with an ``est_count``.

    Each task applies lossy counting (Manku and Motwani, 2002) to its partition, pruning the long
    tail of rare terms that an exact count would have to shuffle. Counts are never overestimated,
    and are underestimated by at most ``1 / bucket_width`` of all term occurrences.
    """
    ship_package(df.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _LossyCounter(k, bucket_width)
        for batch in batches:
            for _, terms in ngrams(batch["words"], *ngram_range):
                counter.add(terms)
        yield from counter.finish().to_batches()

    return (
        df.select(words(col("normalised_text")).alias("words"))
        .mapInArrow(count_partition, "term string, n bigint")
        .groupBy("term")
        .agg(F.sum("n").alias("est_count"))
        .orderBy(desc("est_count"), "term")
        .limit(k)
    )


class _LossyCounter:
    """Track each term's count (``n``) and maximum undercount due to pruning (``missed``)."""

    _SCHEMA = pa.schema({"term": pa.string(), "n": pa.int64(), "missed": pa.int64()})

    def __init__(self, min_terms: int, bucket_width: int) -> None:
        self._at_least = min_terms
        self._one_in = bucket_width
        self._parts = [self._SCHEMA.empty_table()]
        self._seen = 0
        self._allowance = 0

    def add(self, terms: pa.Array) -> None:
        distinct_terms, counts = pc.value_counts(terms).flatten()
        max_errors = pa.repeat(self._allowance, len(counts))
        self._parts.append(
            pa.table([distinct_terms, counts, max_errors], schema=self._SCHEMA)
        )
        self._seen += len(terms)
        if self._seen // self._one_in > self._allowance:
            self._forget_rare_terms()

    def finish(self) -> pa.Table:
        self._forget_rare_terms()
        return self._parts[0].select(["term", "n"])

    def _forget_rare_terms(self) -> None:
        self._allowance = self._seen // self._one_in
        merged = (
            pa.concat_tables(self._parts)
            .group_by("term", use_threads=False)
            .aggregate([("n", "sum"), ("missed", "min")])
            .rename_columns({"n_sum": "n", "missed_min": "missed"})
        )
        upper_bound = pc.add(merged["n"], merged["missed"])
        retained = merged.filter(pc.greater(upper_bound, self._allowance))
        # Retain enough candidates to fill the top-k result even when nearly every term is rare.
        if len(retained) < min(self._at_least, len(merged)):
            retained = merged.take(pc.top_k_unstable(upper_bound, self._at_least))
        self._parts = [retained.select(self._SCHEMA.names)]
