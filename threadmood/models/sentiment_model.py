"""Training, persistence and scoring for a sentiment model (lexicon, vocabulary and classifier)."""

import math
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    arrow_udf,
    col,
    desc,
    element_at,
    exp,
    lit,
    when,
)

from threadmood.functions.sentiment import CLASSES, LABELS
from threadmood.functions.text import words
from threadmood.models.boosting import BoostedClassifier, Losses, boost
from threadmood.models.linear import LinearClassifier
from threadmood.models.vocabulary import Vocabulary
from threadmood.operators.corpus import compute_class_weights
from threadmood.operators.normalising import Lexicon
from threadmood.operators.ordering import top_k_per_group
from threadmood.session import run_concurrently
from threadmood.settings import Settings
from threadmood.sources import files
from threadmood.workspace import materialise, ship_package

CLASSIFIERS = {cls.learner: cls for cls in (BoostedClassifier, LinearClassifier)}

# Training makes hundreds of passes, so each task needs enough rows to amortise its overhead.
_FEWEST_ROWS_PER_TASK = 10_000
_MOST_ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class SentimentModel:
    """The components needed to predict sentiment from text."""

    lexicon: Lexicon
    vocabulary: Vocabulary
    classifier: BoostedClassifier | LinearClassifier
    settings: Settings
    n_train: int
    model_id: str = field(default_factory=lambda: uuid.uuid4().hex)

    def __post_init__(self) -> None:
        self.vocabulary.require(self.lexicon)

    @classmethod
    def train(
        cls, df: DataFrame, lexicon: Lexicon, settings: Settings, learner: str
    ) -> "SentimentModel":
        """Fit the vocabulary, class weights and classifier on ``normalised_text`` and ``category``.

        ``lexicon`` must be the one used to normalise the texts. ``learner`` is 'boosted' or
        'linear'. ``df`` is scanned three times, so it should be materialised.
        """
        if learner not in CLASSIFIERS:
            raise ValueError(f"learner must be one of {', '.join(CLASSIFIERS)}")
        vocabulary, weights, n_train = _summarise_training_data(df, lexicon, settings)
        examples = _build_examples(
            df, vocabulary, _class_weight_column(weights), n_train
        )
        if learner == BoostedClassifier.learner:
            classifier, _ = boost(examples, settings)
        else:
            materialised = materialise(examples, "examples")
            classifier = LinearClassifier.fit(
                materialised, len(vocabulary), list(weights)
            )
        return cls(lexicon, vocabulary, classifier, settings, n_train)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to ``folder``, overwriting any existing model.

        Each file records the model ID, and the vocabulary also records the lexicon ID, so a partial
        write is detected on load.
        """
        self.lexicon.save(folder)
        for name, component in {
            "vocabulary": self.vocabulary,
            "classifier": self.classifier,
        }.items():
            table = component.to_arrow()
            metadata = {**(table.schema.metadata or {}), b"model_id": self.model_id}
            table_with_id = table.replace_schema_metadata(metadata)
            files.write_arrow(spark, f"{folder}/{name}.parquet", table_with_id)
        manifest = {
            "model_id": self.model_id,
            "learner": self.classifier.learner,
            "n_train": self.n_train,
            "settings": asdict(self.settings),
            **self.classifier.description,
        }
        files.write_json(spark, f"{folder}/model.json", manifest)

    @staticmethod
    def is_saved(spark: SparkSession, folder: str) -> bool:
        """Return whether ``folder`` contains a saved model."""
        return files.exists(spark, f"{folder}/model.json")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "SentimentModel":
        """Load a saved model, raising if a component is missing or belongs to another model."""
        manifest = files.read_json(spark, f"{folder}/model.json")
        vocabulary = files.read_arrow(spark, f"{folder}/vocabulary.parquet")
        classifier = files.read_arrow(spark, f"{folder}/classifier.parquet")
        model_ids = {
            table.schema.metadata.get(b"model_id") for table in (vocabulary, classifier)
        }
        if model_ids != {manifest["model_id"].encode()}:
            raise ValueError(f"{folder} holds parts of different models")
        return cls(
            Lexicon.read(spark, folder),
            Vocabulary.from_arrow(vocabulary),
            CLASSIFIERS[manifest["learner"]].from_arrow(classifier),
            Settings(**manifest["settings"]),
            manifest["n_train"],
            manifest["model_id"],
        )

    def predict(
        self, df: DataFrame, name: str, probabilities: bool = False
    ) -> DataFrame:
        """Add the predicted class of ``normalised_text`` as column ``name``, without a shuffle.

        If ``probabilities`` is true, also add ``p_negative``, ``p_neutral`` and ``p_positive``.
        """
        ship_package(df.sparkSession)
        vocabulary = self.vocabulary
        classifier = self.classifier

        @arrow_udf("array<double>")
        def score(batch: pa.Array) -> pa.Array:
            flat_scores = classifier.scores(vocabulary.weigh(batch)).T.ravel()
            return pa.ListArray.from_arrays(
                np.arange(0, len(flat_scores) + 1, len(CLASSES)), flat_scores
            )

        scores = col("scores")
        max_score = array_max("scores")
        max_position = array_position(scores, max_score).cast("int")
        output_cols = {name: element_at(lit(list(CLASSES)), max_position)}
        if probabilities:
            exp_scores = [
                exp(scores[index] - max_score) for index in range(len(CLASSES))
            ]
            output_cols |= {
                f"p_{label.lower()}": x / sum(exp_scores)
                for label, x in zip(LABELS.values(), exp_scores)
            }
        scored = df.withColumn("scores", score(words(col("normalised_text"))))
        return scored.withColumns(output_cols).drop("scores")

    def score_comments(self, comments: DataFrame) -> DataFrame:
        """Add ``normalised_text`` and ``sentiment`` to rows with a raw ``comment_text``."""
        return self.predict(
            self.lexicon.normalise(comments, "comment_text"), "sentiment"
        )

    def explain(self, df: DataFrame, n_terms: int) -> DataFrame:
        """Return the top terms per class by absolute score contribution over the normalised texts.

        ``effect`` is a term's contribution to the class score, relative to the mean of the three
        classes and summed over all texts.
        """
        ship_package(df.sparkSession)
        vocabulary = self.vocabulary
        classifier = self.classifier

        def compute_effects(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(CLASSES), len(vocabulary)))
            for batch in batches:
                total += classifier.effects(vocabulary.weigh(batch["words"]))
            total -= total.mean(axis=0)
            class_indices, term_indices = total.nonzero()
            yield pa.record_batch(
                {
                    "category": np.take(CLASSES, class_indices).astype(np.int32),
                    "term_index": term_indices.astype(np.int32),
                    "term": vocabulary.entries["term"]
                    .take(term_indices)
                    .combine_chunks(),
                    "part": total[class_indices, term_indices],
                }
            )

        # Look up terms in the tasks; a literal would be copied into every query plan description.
        effects = (
            df.select(words(col("normalised_text")).alias("words"))
            .mapInArrow(
                compute_effects,
                "category int, term_index int, term string, part double",
            )
            .groupBy("category", "term_index", "term")
            .agg(F.sum("part").alias("effect"))
        )
        sort_order = [desc(F.round(F.abs("effect"), 6)), "term_index"]
        return top_k_per_group(
            effects, ["category"], sort_order, n_terms, "term_rank"
        ).select(
            "category",
            "term_rank",
            "term",
            when(col("effect") > 0, "for").otherwise("against").alias("direction"),
            "effect",
        )


def compute_loss_curve(
    df: DataFrame, is_train: Column, lexicon: Lexicon, settings: Settings
) -> list[Losses]:
    """Boost on ``is_train`` rows; return train and test losses before each round and at the end."""
    vocabulary, weights, n_train = _summarise_training_data(
        df.filter(is_train), lexicon, settings
    )
    if not n_train:
        raise ValueError("there are no rows to train on")
    examples = _build_examples(
        df,
        vocabulary,
        when(is_train, _class_weight_column(weights)).otherwise(0),
        n_train,
    )
    return boost(examples, settings)[1]


def _summarise_training_data(
    df: DataFrame, lexicon: Lexicon, settings: Settings
) -> tuple[Vocabulary, dict[int, float], int]:
    """Return the vocabulary, class weights and row count of the training data."""
    vocabulary, class_stats = run_concurrently(
        df.sparkSession,
        lambda: Vocabulary.fit(df, settings, lexicon),
        lambda: sorted(compute_class_weights(df).collect()),
    )
    return (
        vocabulary,
        {c.category: c.weight for c in class_stats},
        sum(c.n_rows for c in class_stats),
    )


def _class_weight_column(weights: dict[int, float]) -> Column:
    return lit([weights.get(value, 0.0) for value in CLASSES])[
        col("category") - min(CLASSES)
    ]


def _build_examples(
    df: DataFrame, vocabulary: Vocabulary, weight: Column, n_rows: int
) -> DataFrame:
    """Build an evenly partitioned DataFrame of ``features``, ``category`` and ``weight``."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        min(parallelism, n_rows // _FEWEST_ROWS_PER_TASK + 2),
        math.ceil(n_rows / _MOST_ROWS_PER_TASK),
    )
    examples = vocabulary.vectorise(df).select(
        "features", "category", weight.alias("weight")
    )
    return examples.repartition(n_partitions)
