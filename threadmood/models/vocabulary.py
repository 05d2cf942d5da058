"""Model vocabulary and TF-IDF feature extraction."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    get,
    inline,
    lit,
    posexplode_outer,
    unwrap_udt,
    zeroifnull,
)

from threadmood.functions import text
from threadmood.functions.arrays import nested_literal, dictionary, count_elements
from threadmood.models.sparse import SparseRows, ngrams
from threadmood.operators.normalising import Lexicon
from threadmood.settings import Settings
from threadmood.sources import files
from threadmood.workspace import ship_package

_SCHEMA = pa.schema(
    {
        "term": pa.string(),
        "term_index": pa.int32(),
        "total_count": pa.int64(),
        "doc_count": pa.int64(),
        "idf": pa.float64(),
    }
)

# Sentinel index for a text that contains no vocabulary terms.
NO_TERM = -1


@dataclass(frozen=True)
class Vocabulary:
    """At most ``max_features`` terms in code point order, with their counts and IDF.

    The size limit allows it to be serialised with each task, so features need no join or shuffle.
    """

    entries: pa.Table
    ngram_range: tuple[int, int]
    lexicon_id: str

    @classmethod
    def fit(cls, df: DataFrame, settings: Settings, lexicon: Lexicon) -> "Vocabulary":
        """Select the most frequent terms in ``normalised_text``, breaking ties by code point order.

        ``lexicon`` must be the one that normalised the texts. The vocabulary is only valid with it.
        """
        ngram_range = (settings.ngram_min, settings.ngram_max)
        # Append one empty term to every row to get the total row count in the same pass.
        terms = array_append(text.terms(col("normalised_text"), *ngram_range), "")
        term_counts_df = (
            df.select(inline(count_elements(terms)))
            .groupBy(col("item").alias("term"))
            .agg(F.sum("n").alias("total_count"), count("*").alias("doc_count"))
            .orderBy(col("term") != "", desc("total_count"), "term")
            .limit(settings.max_features + 1)
        )
        term_counts = term_counts_df.toArrow().sort_by("term").to_pylist()
        n_docs = term_counts[0]["doc_count"] if term_counts else 0
        entries = [
            {
                **entry,
                "term_index": i,
                "idf": 1 + math.log((1 + n_docs) / (1 + entry["doc_count"])),
            }
            for i, entry in enumerate(term_counts[1:])
        ]
        return cls(
            pa.Table.from_pylist(entries, _SCHEMA), ngram_range, lexicon.lexicon_id
        )

    @classmethod
    def from_arrow(cls, table: pa.Table) -> "Vocabulary":
        """Build a vocabulary from a table produced by :meth:`to_arrow`."""
        ngram_min, ngram_max = map(int, table.schema.metadata[b"ngram_range"].split())
        lexicon_id = table.schema.metadata.get(b"lexicon_id", b"").decode()
        return cls(table.replace_schema_metadata(), (ngram_min, ngram_max), lexicon_id)

    def to_arrow(self) -> pa.Table:
        """Return the entries with the n-gram range and lexicon ID as schema metadata."""
        ngram_range = " ".join(map(str, self.ngram_range))
        metadata = {"ngram_range": ngram_range, "lexicon_id": self.lexicon_id}
        return self.entries.replace_schema_metadata(metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str, lexicon: Lexicon) -> "Vocabulary":
        """Load a saved vocabulary and validate that it was fitted with ``lexicon``."""
        vocabulary = cls.from_arrow(files.read_arrow(spark, path))
        vocabulary.require(lexicon)
        return vocabulary

    def require(self, lexicon: Lexicon) -> None:
        """Raise ``ValueError`` if the vocabulary was fitted with a different lexicon."""
        if lexicon.lexicon_id != self.lexicon_id:
            raise ValueError("the vocabulary was fitted with another lexicon")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the vocabulary as one Parquet file, which Spark can also read as a table."""
        files.write_arrow(spark, path, self.to_arrow())

    def __len__(self) -> int:
        return len(self.entries)

    @cached_property
    def terms(self) -> list[str]:
        """The terms in index order."""
        return self.entries["term"].to_pylist()

    @cached_property
    def index_of(self) -> Callable[[Column], Column]:
        """A lookup from a term to its index, null for unknown terms."""
        return dictionary({term: index for index, term in enumerate(self.terms)}, "int")

    def term_at(self, term_index: Column) -> Column:
        """Return the term at ``term_index``, or the empty string for ``NO_TERM``."""
        return coalesce(
            get(nested_literal(self.terms, "array<string>"), term_index), lit("")
        )

    def weigh(self, words: pa.Array) -> SparseRows:
        """Compute L2-normalised TF-IDF rows for a batch of tokenised texts."""
        flat_indices = []
        for rows, terms in ngrams(words, *self.ngram_range):
            term_indices = (
                pc.index_in(terms, self.entries["term"]).fill_null(NO_TERM).to_numpy()
            )
            flat_indices.append(
                (rows * len(self) + term_indices)[term_indices != NO_TERM]
            )
        unique_indices, counts = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        rows, terms = np.divmod(unique_indices, len(self))
        weights = counts * self.entries["idf"].to_numpy()[terms]
        norms = np.sqrt(np.bincount(rows, weights**2))
        return SparseRows(len(words), len(self), rows, terms, weights / norms[rows])

    def vectorise(self, df: DataFrame) -> DataFrame:
        """Add a ``features`` column with the sparse TF-IDF vector of ``normalised_text``.

        This runs on Arrow batches because Spark interprets the lambdas of higher-order array
        functions, which makes the equivalent SQL expression several times slower.
        """
        ship_package(df.sparkSession)

        @arrow_udf(VectorUDT())
        def tfidf_udf(words: pa.Array) -> pa.Array:
            return self.weigh(words).to_vectors()

        return df.withColumn("features", tfidf_udf(text.words(col("normalised_text"))))

    def matrix(self, df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return the TF-IDF matrix in long format, with one row per text and term in it.

        A text with no vocabulary terms gets one row with ``NO_TERM`` and weight 0. ``is_first``
        flags exactly one row per text.
        """
        vector = unwrap_udt("features")
        exploded = posexplode_outer(arrays_zip("indices", "values")).alias(
            "place", "cell"
        )
        return (
            self.vectorise(df)
            .select(
                *passthrough_cols,
                vector["indices"].alias("indices"),
                vector["values"].alias("values"),
            )
            .select(*passthrough_cols, exploded)
            .select(
                *passthrough_cols,
                coalesce("cell.indices", lit(NO_TERM)).alias("term_index"),
                coalesce("cell.values", lit(0.0)).alias("weight"),
                (zeroifnull("place") == 0).alias("is_first"),
            )
        )
