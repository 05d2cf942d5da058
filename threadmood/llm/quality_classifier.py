"""Score text quality from pooled word vectors, using a classifier trained on labelled documents."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, xxhash64

from threadmood.llm.batches import Columns, map_texts, slice_by_bytes
from threadmood.llm.inputs import doc_id, text_or_empty
from threadmood.llm.joins import bounded_sample
from threadmood.llm.network import Network
from threadmood.llm.random_indexing import N_FEATURES, WordVectors
from threadmood.workspace import ship_package


@dataclass(frozen=True)
class QualityClassifier:
    """Scores documents with word vectors and a calibrated network, based only on their text."""

    vectors: WordVectors
    network: Network

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int = 30_000
    ) -> "QualityClassifier":
        """Fit word vectors on all documents and train the network on the labelled ones.

        ``labels`` has a ``doc_id`` and a ``quality`` of 0 or 1. At most ``max_examples`` labelled
        documents are used, sampled by id hash. Null labels, invalid labels and labels with no
        matching document are skipped, and multiple labels for a document are averaged. If there
        are no valid labels, as with empty input, every score is 0.5.
        """
        vectors = WordVectors.fit(docs)
        valid_labels = (
            labels.select(doc_id(), col("quality").cast("double"))
            .filter(col("quality").isin(0, 1))
            .groupBy("doc_id")
            .agg(avg("quality").alias("label"))
            .join(docs.select(doc_id()).distinct(), "doc_id")
        )
        sampled_labels = bounded_sample(valid_labels, "doc_id", max_examples)
        broadcast_vectors = docs.sparkSession.sparkContext.broadcast(vectors)

        def extract_features(batch: pa.RecordBatch) -> Columns:
            features = [
                vector.tobytes()
                for vector in broadcast_vectors.value.pool(batch["text"])
            ]
            return {
                "doc_id": batch["doc_id"],
                "label": batch["label"],
                "features": features,
            }

        labelled_docs = docs.select(doc_id(), "text").join(
            broadcast(sampled_labels), "doc_id"
        )
        doc_features = map_texts(
            labelled_docs,
            extract_features,
            "doc_id bigint, label double, features binary",
        )
        examples = (
            doc_features.orderBy(xxhash64("doc_id"), "features")
            .limit(max_examples)
            .toArrow()
        )
        features = np.frombuffer(b"".join(examples["features"].to_pylist()), np.float32)
        network = Network.fit(
            features.reshape(-1, N_FEATURES), examples["label"].to_numpy()
        )
        return cls(vectors, network)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``score``, the probability of good quality, preserving all other columns.

        Null, empty and blank texts all get the same score. Duplicate rows are preserved.
        """
        return docs.withColumn("score", self._score(docs))

    def keep(self, docs: DataFrame, min_score: float) -> DataFrame:
        """Filter to rows that score at least ``min_score``, leaving their columns unchanged."""
        return docs.filter(self._score(docs) >= min_score)

    def _score(self, docs: DataFrame) -> Column:
        ship_package(docs.sparkSession)
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            model = broadcast_model.value
            scores = np.zeros(len(texts))
            for chunk in slice_by_bytes(texts):
                scores[chunk] = model.network.probabilities(
                    model.vectors.pool(texts[chunk])
                )
            return pa.array(scores)

        return quality_score(text_or_empty())
