"""Text processing jobs: normalisation, lexicon maintenance, vocabulary fitting and TF-IDF."""

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from threadmood.functions.arrays import explode_non_null
from threadmood.functions.times import month_label, parse_timestamp, to_utc_date
from threadmood.models.vocabulary import Vocabulary
from threadmood.operators import features
from threadmood.operators.deliveries import deduplicate_by_id
from threadmood.operators.normalising import Lexicon, count_tokens, propose_lemmas
from threadmood.plans.corpus import merge_label_files
from threadmood.plans.inputs import read_clean_corpus, materialise_normalised_texts
from threadmood.session import run_concurrently
from threadmood.settings import load_settings
from threadmood.sources import files
from threadmood.sources.tables import read_table
from threadmood.workspace import materialise, new_shared_path

TERMS_PER_CLASS = 10


def _read_comment_texts(spark: SparkSession, data_dir: str, *more: Column) -> DataFrame:
    comments = read_table(spark, data_dir, "video_comments")
    return deduplicate_by_id(comments, "comment_id", "comment_text", *more)


def _fit_corpus_vocabulary(
    spark: SparkSession, data_dir: str, lexicon: Lexicon, params: str | None
) -> Vocabulary:
    texts = lexicon.normalise(read_clean_corpus(spark, data_dir), "clean_comment")
    return Vocabulary.fit(texts, load_settings(spark, params), lexicon)


def _load_or_fit_vocabulary(
    spark: SparkSession, data_dir: str, lexicon: Lexicon, model_dir: str | None
) -> Vocabulary:
    """Load the vocabulary from ``model_dir``; if None, fit one on the corpus and save it first."""
    path = f"{model_dir or new_shared_path(spark, 'vocabulary')}/vocabulary.parquet"
    if model_dir is None:
        _fit_corpus_vocabulary(spark, data_dir, lexicon, None).save(spark, path)
    return Vocabulary.load(spark, path, lexicon)


def _prepare_corpus_and_vocabulary(
    spark: SparkSession, data_dir: str, params: str | None
) -> tuple[DataFrame, Vocabulary]:
    lexicon = Lexicon.read(spark, data_dir)
    texts = materialise_normalised_texts(read_clean_corpus(spark, data_dir), lexicon)
    return texts, Vocabulary.fit(texts, load_settings(spark, params), lexicon)


def normalise_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise every collected comment exactly as training does."""
    comments = _read_comment_texts(spark, data_dir)
    return (
        Lexicon.read(spark, data_dir)
        .normalise(comments, "comment_text")
        .drop("comment_text")
    )


def token_fates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each token's frequency and its outcome after stop word removal and lemmatisation."""
    token_counts = count_tokens(_read_comment_texts(spark, data_dir), "comment_text")
    outcomes = Lexicon.read(spark, data_dir).with_fates(token_counts)
    return outcomes.select("token", "fate", "becomes", "n", "n_comments")


def suggest_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest lemma dictionary entries for plurals whose singular also occurs in the comments."""
    lexicon = Lexicon.read(spark, data_dir)
    return propose_lemmas(_read_comment_texts(spark, data_dir), "comment_text", lexicon)


def adopt_suggested_lemmas(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    params: str | None = None,
) -> DataFrame:
    """Add suggested lemmas as a new lexicon version and report the feature skew for an old model.

    Each version is a directory containing a lexicon and the vocabulary fitted with it. Saved
    versions are immutable, and a rerun with no changes creates no new version.
    """
    out_dir = out_dir or new_shared_path(spark, "lexicon-adoption")
    current = Lexicon.read(spark, data_dir)
    extended = current.with_lemmas(
        materialise(suggest_lemmas(spark, data_dir), "suggestions")
    )

    def fit_and_save(lexicon: Lexicon) -> tuple[Lexicon, Vocabulary]:
        vocabulary = _fit_corpus_vocabulary(spark, data_dir, lexicon, params)
        version_dir = _get_or_create_version(
            spark, f"{out_dir}/lexicons", lexicon, vocabulary
        )
        saved_lexicon = Lexicon.read(spark, version_dir)
        return saved_lexicon, Vocabulary.load(
            spark, f"{version_dir}/vocabulary.parquet", saved_lexicon
        )

    (old_lexicon, old_vocabulary), (new_lexicon, new_vocabulary) = fit_and_save(
        current
    ), fit_and_save(extended)
    texts = _read_comment_texts(spark, data_dir).dropna(subset="comment_text")
    for output_col, lexicon in {
        "old_text": old_lexicon,
        "new_text": new_lexicon,
    }.items():
        texts = lexicon.normalise(texts, "comment_text").withColumnRenamed(
            "normalised_text", output_col
        )
    return features.compare_readings(
        texts.drop("comment_text"), old_vocabulary, new_vocabulary
    )


def _get_or_create_version(
    spark: SparkSession, root: str, lexicon: Lexicon, vocabulary: Vocabulary
) -> str:
    """Return the version directory that holds this vocabulary, creating one if none matches."""
    for version in count(1):
        version_dir = f"{root}/version={version}"
        path = f"{version_dir}/vocabulary.parquet"
        if not files.exists(spark, f"{version_dir}/_FINISHED"):
            lexicon.save(version_dir)
            vocabulary.save(spark, path)
            files.write_bytes(spark, f"{version_dir}/_FINISHED", b"")
        if Vocabulary.from_arrow(files.read_arrow(spark, path)) == vocabulary:
            return version_dir


def comment_term_counts(
    spark: SparkSession, data_dir: str, params: str | None = None
) -> DataFrame:
    """Count the n-grams (one to three words by default) in each clean labelled comment."""
    settings = load_settings(spark, params)
    texts = Lexicon.read(spark, data_dir).normalise(
        read_clean_corpus(spark, data_dir), "clean_comment"
    )
    return features.term_counts(texts, "row_id", settings.ngram_min, settings.ngram_max)


def fit_vocabulary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    params: str | None = None,
) -> DataFrame:
    """Save the corpus's most frequent terms with their index and inverse document frequency."""
    path = f"{out_dir or new_shared_path(spark, 'vocabulary')}/vocabulary.parquet"
    _fit_corpus_vocabulary(spark, data_dir, Lexicon.read(spark, data_dir), params).save(
        spark, path
    )
    return spark.read.parquet(path)


def build_tfidf_training_matrix(
    spark: SparkSession, data_dir: str, params: str | None = None
) -> DataFrame:
    """Build the sparse TF-IDF matrix of the clean corpus, with one row per stored entry."""
    texts, vocabulary = _prepare_corpus_and_vocabulary(spark, data_dir, params)
    term = vocabulary.term_at(col("term_index")).alias("term")
    return vocabulary.matrix(texts, "row_id").select(
        "row_id", "term_index", term, "weight"
    )


def get_top_terms_per_class(
    spark: SparkSession, data_dir: str, params: str | None = None
) -> DataFrame:
    """Return the ten terms with the highest mean TF-IDF weight in each class."""
    texts, vocabulary = _prepare_corpus_and_vocabulary(spark, data_dir, params)
    return features.heaviest_terms(texts, vocabulary, TERMS_PER_CLASS)


def save_model_input_example(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    params: str | None = None,
) -> DataFrame:
    """Save the model signature and an input example of five dense feature vectors."""
    out_dir = out_dir or new_shared_path(spark, "input-example")
    texts, vocabulary = _prepare_corpus_and_vocabulary(spark, data_dir, params)
    example = features.save_input_example(texts, vocabulary, out_dir)
    entries = example.select(
        "row_id", posexplode("weights").alias("term_index", "weight")
    )
    term = vocabulary.term_at(col("term_index")).alias("term")
    return entries.select("row_id", "term_index", term, "weight")


def vectorise_video_comments(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Vectorise collected comments with a saved vocabulary, without refitting it."""
    lexicon = Lexicon.read(spark, data_dir)
    vocabulary = _load_or_fit_vocabulary(spark, data_dir, lexicon, model_dir)
    texts = lexicon.normalise(_read_comment_texts(spark, data_dir), "comment_text")
    return vocabulary.matrix(texts, "comment_id").drop("is_first")


def compute_vocabulary_coverage_by_month(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute vocabulary coverage of each month's comments, to help decide when to retrain."""
    lexicon = Lexicon.read(spark, data_dir)
    vocabulary = _load_or_fit_vocabulary(spark, data_dir, lexicon, model_dir)
    month = month_label(to_utc_date(parse_timestamp(col("published_at"))))
    comments = _read_comment_texts(
        spark, data_dir, explode_non_null(month).alias("month_label")
    )
    texts = lexicon.normalise(comments.fillna("", ["comment_text"]), "comment_text")
    return features.coverage(texts, "month_label", vocabulary)


def refresh_vocabulary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    params: str | None = None,
) -> DataFrame:
    """Merge new label files, save the next vocabulary version and compare it with the previous one.

    The first version is fitted on the original corpus, without any merged files. A rerun with no
    changes creates no new version.
    """
    out_dir = out_dir or new_shared_path(spark, "vocabulary-refresh")
    lexicon = Lexicon.read(spark, data_dir)
    latest_version = (
        files.get_latest_version(spark, f"{out_dir}/vocabularies", "vocabulary.parquet")
        or 1
    )

    def get_path(version: int) -> str:
        return f"{out_dir}/vocabularies/version={version}/vocabulary.parquet"

    def load_or_fit_latest() -> Vocabulary:
        if not files.exists(spark, get_path(latest_version)):
            _fit_corpus_vocabulary(spark, data_dir, lexicon, params).save(
                spark, get_path(latest_version)
            )
        return Vocabulary.from_arrow(files.read_arrow(spark, get_path(latest_version)))

    def refit() -> Vocabulary:
        texts = lexicon.normalise(
            merge_label_files(spark, data_dir, out_dir), "clean_comment"
        )
        return Vocabulary.fit(texts, load_settings(spark, params), lexicon)

    saved, refreshed = run_concurrently(spark, load_or_fit_latest, refit)
    version = latest_version
    if latest_version == 1 or refreshed != saved:
        version += 1
        refreshed.save(spark, get_path(version))
    old_terms, new_terms = (
        spark.read.parquet(get_path(v)) for v in (version - 1, version)
    )
    return features.vocabulary_changes(old_terms, new_terms)
