"""Input preparation shared by multiple jobs."""

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from threadmood.functions.videos import extract_video_id
from threadmood.models.sentiment_model import SentimentModel
from threadmood.operators.corpus import clean_rows, split_at_random, split_by_hash
from threadmood.operators.normalising import Lexicon
from threadmood.settings import load_settings
from threadmood.sources.tables import read_table
from threadmood.workspace import materialise


def read_visits(spark: SparkSession, data_dir: str, host: str) -> DataFrame:
    """Read visits and extract ``video_id`` from each URL (null if it is not a watch page)."""
    visits_df = read_table(spark, data_dir, "tab_visits")
    return visits_df.withColumn("video_id", extract_video_id(col("tab_url"), host))


def read_clean_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled corpus, dropping invalid and duplicate rows."""
    return clean_rows(read_table(spark, data_dir, "labelled_comments"))


def materialise_normalised_texts(df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Replace the raw text of labelled rows with ``normalised_text`` and materialise for reuse."""
    return materialise(
        lexicon.normalise(df, "clean_comment").drop("clean_comment"), "corpus"
    )


def materialise_hash_split_texts(
    spark: SparkSession, data_dir: str, lexicon: Lexicon
) -> DataFrame:
    """Materialise the normalised corpus with a hash-based train/test split."""
    return materialise_normalised_texts(
        split_by_hash(read_clean_corpus(spark, data_dir)), lexicon
    )


def load_or_train_model(
    spark: SparkSession, data_dir: str, model_dir: str | None, out_dir: str
) -> SentimentModel:
    """Load the model from ``model_dir``, defaulting to the job's output directory.

    If the default location has no model, train a linear model on the corpus's training split and
    save it there, so a resumed job reuses it. A model always scores with the lexicon it was
    trained with; a warning is issued if the lexicon in ``data_dir`` has since changed.
    """
    model_path = model_dir or f"{out_dir}/model"
    lexicon = Lexicon.read(spark, data_dir)
    if model_dir is None and not SentimentModel.is_saved(spark, model_path):
        settings = load_settings(spark)
        split_df = split_at_random(
            read_clean_corpus(spark, data_dir), settings.test_size
        )
        train_df = materialise_normalised_texts(
            split_df.filter(col("split") == "train"), lexicon
        )
        SentimentModel.train(train_df, lexicon, settings, "linear").save(
            spark, model_path
        )
    model = SentimentModel.load(spark, model_path)
    if model.lexicon.lexicon_id != lexicon.lexicon_id:
        warnings.warn(
            f"{model_path} keeps to its own lexicon; retrain it to use that of {data_dir}"
        )
    return model
