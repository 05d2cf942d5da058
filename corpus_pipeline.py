"""Build packed training sequences from raw documents: filter, deduplicate, mix and pack.

Each stage takes a SparkSession, the output of the previous stage and the input data directory.
All stages but the last return documents with their columns unchanged. Handling of null, empty and
very long texts, duplicate rows and empty input is defined by each stage's underlying operator.
"""

from pyspark.sql import DataFrame, SparkSession

from threadmood.llm import queries
from threadmood.llm.exact_dedup import drop_duplicates
from threadmood.llm.inputs import read_documents
from threadmood.llm.jaccard_join import drop_near_duplicates
from threadmood.workspace import materialise


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by classifier score. Texts with no words score equally; without labels, keep all."""
    return queries.fit_quality_classifier(docs, sf_dir).keep(
        docs, queries.MIN_QUALITY_SCORE
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring whitespace. Keep the longest row, or the first on a tie."""
    return drop_duplicates(
        docs, queries.text_without_whitespace(), queries.longest_first()
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first row per near-duplicate group (word 5-gram Jaccard >= 0.8) and blank texts."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the training mix; each appears zero, one or two times."""
    return queries.build_training_mix(docs).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of every row, including duplicates, into 2,048-token sequences."""
    return queries.build_packing_plan(docs)


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage in PIPELINE_STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs
