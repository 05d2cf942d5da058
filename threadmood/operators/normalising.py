"""Text normalisation shared by training and scoring."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial

import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    arrow_udf,
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    isnotnull,
    length,
    lit,
    pmod,
    posexplode_outer,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from threadmood.functions.arrays import dictionary, count_elements
from threadmood.functions.text import digest, tokenize
from threadmood.session import run_concurrently
from threadmood.sources.tables import read_table, save_table, get_table_path

# Stop words that are kept because they negate or qualify a sentiment.
NEGATIONS = ("not", "but", "however", "no", "yet")

# English plural suffixes mapped to their singular equivalents.
PLURAL_ENDINGS = {
    "s": "",
    "ses": "s",
    "xes": "x",
    "zes": "z",
    "ches": "ch",
    "shes": "sh",
    "men": "man",
    "ies": "y",
    "ves": "f",
}

# Number of salt buckets for skewed join keys (frequent tokens or duplicated texts).
_N_SALTS = 64
_LEXICON_TABLES = ("stop_words", "noun_lemmas")


@dataclass
class Lexicon:
    """A stop word list (``word``) and a lemma dictionary (``word_form``, ``lemma``).

    Up to ``max_inline`` entries are inlined into the query, so normalisation needs no shuffle.
    A larger lexicon is joined to the tokens instead, with salting to avoid hot keys.
    """

    stop_words: DataFrame
    noun_lemmas: DataFrame
    max_inline: int = 100_000

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Lexicon":
        """Read the lexicon from a directory of input tables."""
        return cls(*(read_table(spark, data_dir, name) for name in _LEXICON_TABLES))

    def save(self, output_dir: str) -> None:
        """Write both tables to a directory in the layout that :meth:`read` expects."""
        writes = [
            partial(save_table, getattr(self, name), get_table_path(output_dir, name))
            for name in _LEXICON_TABLES
        ]
        run_concurrently(self.stop_words.sparkSession, *writes)

    @cached_property
    def lexicon_id(self) -> str:
        """An order-independent fingerprint of all entries, used to detect lexicon changes."""
        hashes_df = self.noun_lemmas.select(
            xxhash64("word_form", "lemma").alias("entry")
        )
        hashes_df = hashes_df.union(self.stop_words.select(xxhash64("word")))
        return "{}:{}".format(*hashes_df.agg(count("*"), bit_xor("entry")).first())

    def with_lemmas(self, new_lemmas_df: DataFrame) -> "Lexicon":
        """Return a copy with extra ``word_form`` and ``lemma`` pairs, whose forms must be new."""
        lemmas_df = self.noun_lemmas.unionByName(
            new_lemmas_df.select("word_form", "lemma")
        )
        return Lexicon(self.stop_words, lemmas_df, self.max_inline)

    def normalise(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add ``normalised_text`` by tokenising, removing stop words and lemmatising nouns.

        Null text stays null; a text with no remaining tokens becomes the empty string.
        """
        if self._replacements is None:
            return self._normalise_by_join(df, text_col)
        lookup = dictionary(self._replacements, "string")
        tokens = transform(tokenize(col(text_col)), lambda t: coalesce(lookup(t), t))
        return df.withColumn(
            "normalised_text", array_join(array_remove(tokens, ""), " ")
        )

    def with_fates(self, df: DataFrame) -> DataFrame:
        """Add the normalisation action (``fate``) and result (``becomes``) for each ``token``."""
        is_dropped = col("_dropped").isNotNull()
        is_inflected = col("_lemma").isNotNull()
        lemmas_df = self.noun_lemmas.selectExpr("word_form AS token", "lemma AS _lemma")
        action = (
            when(is_dropped, "dropped")
            .when(is_inflected, "lemmatised")
            .otherwise("kept")
        )
        dropped_df = self._dropped_tokens().withColumn("_dropped", lit(True))
        return (
            self._join(df, [dropped_df, lemmas_df], "token", "left")
            .withColumn("fate", action)
            .withColumn("becomes", when(~is_dropped, coalesce("_lemma", "token")))
            .drop("_dropped", "_lemma")
        )

    def without_stop_words(self, df: DataFrame) -> DataFrame:
        """Drop rows whose ``word`` is in the stop word list, including negations."""
        return self._join(df, [self.stop_words], "word", "left_anti")

    def _join(
        self, df: DataFrame, lookup_dfs: list[DataFrame], join_key: str, how: str
    ) -> DataFrame:
        if self._replacements is not None:
            lookup_dfs, join_keys = map(broadcast, lookup_dfs), [join_key]
        else:
            exploded_salts = explode(sequence(lit(0), lit(_N_SALTS - 1)))
            lookup_dfs = [
                lookup_df.withColumn("_salt", exploded_salts)
                for lookup_df in lookup_dfs
            ]
            df = df.withColumn("_salt", _salt(df))
            join_keys = [join_key, "_salt"]
        for lookup_df in lookup_dfs:
            df = df.join(lookup_df, join_keys, how)
        return df.drop("_salt")

    def _dropped_tokens(self) -> DataFrame:
        return self.stop_words.filter(~col("word").isin(*NEGATIONS)).selectExpr(
            "word AS token"
        )

    @cached_property
    def _replacements(self) -> dict[str, str] | None:
        """A map from token to replacement ('' if dropped), or None if it exceeds ``max_inline``."""
        lemmas_df = self.noun_lemmas.select("word_form", "lemma")
        dropped_df = self._dropped_tokens().withColumn("lemma", lit(""))
        entries = lemmas_df.union(dropped_df).limit(self.max_inline + 1).toArrow()
        if len(entries) > self.max_inline:
            return None
        pairs = list(zip(*entries.to_pydict().values()))
        return dict(pairs) | {
            token: "" for token, replacement in pairs if not replacement
        }

    def _normalise_by_join(self, df: DataFrame, text_col: str) -> DataFrame:
        keyed_df = df.withColumn("_text_key", struct(digest(col(text_col)), _salt(df)))
        tokens_df = (
            keyed_df.select("_text_key", text_col)
            .distinct()
            .select(
                "_text_key",
                posexplode_outer(tokenize(col(text_col))).alias("place", "token"),
            )
        )
        ordered_tokens = sort_array(collect_list(struct("place", "becomes")))["becomes"]
        normalised_df = (
            self.with_fates(tokens_df)
            .groupBy("_text_key")
            .agg(
                array_join(array_remove(ordered_tokens, ""), " ").alias(
                    "normalised_text"
                )
            )
        )
        normalised_text = when(isnotnull(text_col), col("normalised_text"))
        joined_df = keyed_df.join(normalised_df, "_text_key").drop("_text_key")
        return joined_df.withColumn("normalised_text", normalised_text)


def _salt(df: DataFrame) -> Column:
    return pmod(F.hash(*df.columns), lit(_N_SALTS))


def english_stop_words(spark: SparkSession) -> DataFrame:
    """Return Spark's default English stop words, as a fallback for a lexicon without its own."""
    stop_words = StopWordsRemover.loadDefaultStopWords("english")
    return spark.createDataFrame(pa.table({"word": sorted(set(stop_words))}))


def build_lemmas(
    df: DataFrame, text_col: str, lemmatise: Callable[[str], str]
) -> DataFrame:
    """Build a lemma dictionary by calling a Python lemmatiser once per distinct token."""

    @arrow_udf("string")
    def lemmatise_udf(word_forms: pa.Array) -> pa.Array:
        return pa.array(map(lemmatise, word_forms.to_pylist()), pa.string())

    forms_df = df.select(explode(tokenize(col(text_col))).alias("word_form")).distinct()
    # Mark the UDF nondeterministic, or Spark pushes the filter and the UDF below the shuffle.
    lemmas_df = forms_df.withColumn(
        "lemma", lemmatise_udf.asNondeterministic()("word_form")
    )
    return lemmas_df.filter(col("lemma") != col("word_form"))


def count_tokens(df: DataFrame, text_col: str) -> DataFrame:
    """Return each ``token`` with its total count (``n``) and document count (``n_comments``)."""
    return (
        df.select(inline(count_elements(tokenize(col(text_col)))))
        .groupBy(col("item").alias("token"))
        .agg(F.sum("n").alias("n"), count("*").alias("n_comments"))
    )


def propose_lemmas(df: DataFrame, text_col: str, lexicon: Lexicon) -> DataFrame:
    """Pair each word missing from the lemma dictionary with its shortest singular in the texts."""
    word_counts_df = (
        lexicon.with_fates(count_tokens(df, text_col))
        .filter(col("becomes").rlike(r"\A[a-z]+\z"))
        .groupBy(col("becomes").alias("word"))
        .agg(F.sum("n").alias("n"))
    )
    known_words_df = lexicon.noun_lemmas.select(
        explode(array("word_form", "lemma")).alias("word_form")
    )
    word = col("word")
    singulars = [
        when(word.endswith(plural), regexp_replace(word, rf"{plural}\z", singular))
        for plural, singular in PLURAL_ENDINGS.items()
    ]
    candidates_df = word_counts_df.select(
        word.alias("word_form"),
        col("n").alias("form_count"),
        explode(array_compact(array(*singulars))).alias("lemma"),
    )
    shortest_lemma = F.min(struct(length("lemma"), "lemma", "lemma_count"))
    return (
        candidates_df.join(word_counts_df.toDF("lemma", "lemma_count"), "lemma")
        .groupBy("word_form", "form_count")
        .agg(shortest_lemma.alias("choice"))
        .join(known_words_df, "word_form", "left_anti")
        .select("word_form", "choice.lemma", "form_count", "choice.lemma_count")
    )
